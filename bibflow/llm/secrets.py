"""Secret scans: credential patterns, and values in credential contexts that would take many guesses."""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from bibflow.llm.texts import add_columns

#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "guess")
FIELDS = "secrets array<struct<kind:string,start:int,end:int,value_start:int,guesses:double>>"
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
#: Part of a value without quotes: it goes on up to white space, a quote, a tag, or the next setting after `&`, `,` or `;`.
PART = r"""(?:[^\s"'&,;<]|[&,;](?![\w\x20]{1,40}=)|<(?![a-z/]))"""
#: `pass` at the end of a longer name, but not of a common word such as compass or bypass.
PASS = r"(?<!com)(?<!by)(?<!sur)(?<!tres)(?<!over)(?<!under)pass"
#: Other names that a credential is given to.
NAMES = "password|passwd|passphrase|pwd|secret|token|credentials?|auth|(?:api|private|access|secret)[_-]?key"
#: Places where a credential stands, with the whole value: after a name (which may have a prefix), in authorization headers, and in the user part of an address.
#: The first characters are looked at ahead of the rest, which makes the search three times as fast.
CONTEXT = re.compile(
    rf"""(?=[patsc:b])(?:(?:{NAMES}|{PASS})["']?\x20*[:=]\x20*"""
    rf"""(?:"([^"\s]{{8,}})"|'([^'\s]{{8,}})'|["']?({PART}{{8,}}))|\bbearer\x20+([^\s"'<>@,;]{{8,}})"""
    # What follows a colon in an address is a port, or a password with an @ after it; it may hold a slash that should have been escaped.
    rf"""|://[^\s/:@]*:(?!\d{{1,5}}[/?\#])(?:([^\s/?\#"'<>]{{8,}})|((?:(?!://)[^\s"'<>@,;]){{8,}}+))@)""",
    re.I | re.A,
)
#: What every text with a match of ASSIGN, ACCESS, HEX or CONTEXT holds. Arrow searches a column for it in a fraction of the time that they take.
TRACE = (
    rf"""(?i:(?:{NAMES}|pass)["']?\x20*[:=]|bearer\x20)|AKIA[A-Z0-9]{{16}}|[0-9a-f]{{24}}"""
    r"""|://[^\s/:@]*:[^\s"'<>]{8,}@"""
)
#: Groups of CONTEXT whose value has no mark at its end, so that punctuation after it isn't part of it.
OPEN = (3, 4)
#: Common passwords and words in them, the most common first.
WORDS = (
    "password 123456 qwerty admin welcome letmein secret login test root user guest master dragon monkey football baseball "
    "sunshine princess shadow iloveyou trustno hello summer winter spring autumn monday friday money love pass default change "
    "changeme example token server system database company office computer internet google apple android windows linux "
    "january february march april may june july august september october november december your here key none null true false "
    "bearer bond bonds share shares stock security securities instrument instruments certificate certificates cheque cheques document "
    "documents tokens credentials authentication authorization authorized required"
).split()
KEYBOARD = ("`1234567890-=", "qwertyuiop[]\\", "asdfghjkl;'", "zxcvbnm,./")
LOOKALIKES = str.maketrans("4@83!10$57", "aabeiiosst")
#: What one segment costs beyond its own guesses, in powers of ten: the guesser has to try how to cut the value.
CUT = 0.3
#: From this cost on a value is taken for a secret. Eight random characters cost 8.3, or a little less where some of them form a piece by chance.
STRONG = 6.5

#: Common pairs of letters in running text of European languages, the more common ones first.
PAIRS = frozenset((
    "en er th he in an re on de es te nd at ti or st ar is et le se ed to it nt ha al ou ng ie la me ve ch ra ge ne ri ro as li "
    "io be ic el co us ur em un ei ma ue ta ll ce di il si ai om sc ca no ss ea ns ho hi tr ut ac ni so po pr ec lo mo da wa we "
    "ol vi fo pe ab ad id am im ir ul ig ot wi sh ly ow os qu au eu ui tt rt rs rd nc ct mp ke ko ku ki vo va do du mi mu sa su "
    "pa pi pu ba bo bu fa fe fi ga go gi gu na nu ru lu tu ff nn mm pp hn hr ck pf tz eh uh ah uc ey ay av iv ev"
).split())
#: A word-like run of letters is among the first so many, as a power of ten, that a guesser would try, however long it is.
WORD_GUESSES = 5.0
_LETTERS = re.compile(r"[^\W\d_]{4,}")

_DATE = re.compile(r"(?:19|20)\d\d(?:[-/._]?(?:0[1-9]|1[0-2])[-/._]?(?:0[1-9]|[12]\d|3[01]))?|(?:0[1-9]|[12]\d|3[01])[-/._]?(?:0[1-9]|1[0-2])[-/._]?(?:19|20)\d\d")
_REPEAT = re.compile(r"(.{1,8}?)\1+")


def _neighbours() -> frozenset[str]:
    """Pairs of keys that lie beside each other on a keyboard, or follow each other in the alphabet or in counting."""
    pairs = {a + b for row in KEYBOARD for a, b in zip(row, row[1:])}
    pairs |= {a + b for upper, lower in zip(KEYBOARD, KEYBOARD[1:]) for i, b in enumerate(lower) for a in upper[i : i + 2]}
    pairs |= {chr(c) + chr(c + 1) for c in [*range(48, 57), *range(97, 122)]}
    return frozenset(pairs | {p[::-1] for p in pairs})


_WALKS = _neighbours()


def is_wordlike(run: str) -> bool:
    """Whether a run of letters reads like a word: in one case but for its first letter, and mostly of common pairs.

    Letters beyond ASCII count as common, so that words of other scripts are words.
    """
    if run[1:] not in (run[1:].lower(), run[1:].upper()):
        return False
    plain = run.lower()
    common = sum(pair in PAIRS or not pair.isascii() for pair in map("".join, zip(plain, plain[1:])))
    return 5 * common >= 3 * (len(plain) - 1)


def guess_cost(value: str) -> float:
    """How many guesses a value would take, as a power of ten: the cheapest way to cut it into known pieces.

    Pieces are common passwords (a guess per rank, more with capitals or look-alike characters), runs of letters that read
    like words, dates, repeats of a short unit, walks over neighbouring keys, and spans of free characters at ten guesses each. Runs in
    linear time, and depends on the value alone.
    """
    plain = value.lower()
    swapped = plain.translate(LOOKALIKES)
    cost = [0.0] + [math.inf] * len(value)
    free = [False] * (len(value) + 1)
    walk = repeated = lettered = 0
    for at in range(len(value)):
        here = cost[at]

        def reach(end: int, guesses: float) -> None:
            if here + guesses + CUT < cost[end]:
                cost[end], free[end] = here + guesses + CUT, False

        for end in range(at + 3, min(len(value), at + LONGEST) + 1):
            rank = _RANKS.get(plain[at:end]) or 2 * _RANKS.get(swapped[at:end], 0)
            if rank:
                reach(end, math.log10(rank * (1 if value[at:end] == plain[at:end] else 2)))
        if at >= lettered and (letters := _LETTERS.match(value, at)):
            lettered = letters.end()
            if is_wordlike(letters[0]):
                reach(lettered, WORD_GUESSES)
        if value[at].isdigit() and (date := _DATE.match(value, at)):
            reach(date.end(), 2.0 if len(date[0]) == 4 else 4.5)
        if at >= repeated and (repeat := _REPEAT.match(plain, at)):
            repeated = repeat.end()
            if len(repeat[0]) > 2:
                reach(repeat.end(), len(repeat[1]) + math.log10(len(repeat[0]) / len(repeat[1])))
        if at >= walk:
            walk = at + 1
            while walk < len(value) and plain[walk - 1 : walk + 1] in _WALKS:
                walk += 1
            if walk - at > 2:
                reach(walk, 1.7 + math.log10(walk - at))
        step = here + 1 + (0 if free[at] else CUT)
        if step < cost[at + 1]:
            cost[at + 1], free[at + 1] = step, True
    return cost[-1]


_RANKS = {word: rank for rank, word in enumerate(WORDS, 1)}
LONGEST = max(map(len, WORDS))


def scan_text(text: str) -> list[tuple[str, int, int, int, float | None]]:
    """The secrets of a text: kind, start, end, where the value itself starts, and the value's guess cost where it was taken."""
    found = [("assign", m.start(), m.end(), m.start(2), guess_cost(m[2])) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", m.start(), m.end(), m.start(), None) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", m.start(), m.end(), m.start(), None) for m in HEX.finditer(text)]
    known = sorted((start, end) for _, start, end, _, _ in found)
    starts, covered = [a for a, _ in known], list(accumulate((z for _, z in known), max))
    for m in CONTEXT.finditer(text):
        start, end = m.span(m.lastindex)
        if m.lastindex in OPEN:
            end = start + len(text[start:end].rstrip(",;:.()[]{}<>"))
        # A value that a pattern covers as a whole is listed once; one that goes on beyond the pattern is listed beside it.
        before = bisect_right(starts, start)
        if start < end and not (before and covered[before - 1] >= end) and (cost := guess_cost(text[start:end])) >= STRONG:
            found.append(("guess", start, end, start, cost))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def may_hold_secrets(texts: pa.Array) -> list[bool]:
    """Whether each text is worth a scan: `scan_text` finds nothing in the others, null ones among them."""
    return pc.fill_null(pc.match_substring_regex(texts, TRACE), False).to_pylist()


def find_secrets(docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """Find the secrets of every whole text, as `secrets`: kind, start, end (characters, end exclusive), value_start, guesses.

    `assign` is a value given to a password, secret, token or key, `access` a cloud access key, `hex` a long hexadecimal
    string, and `guess` a whole value in a credential context that takes 10^6.5 guesses or more; it may overlap the others.
    Null texts have none.
    """
    names = ("kind", "start", "end", "value_start", "guesses")
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value_start", pa.int32()), ("guesses", pa.float64())]))

    def find(piece: pa.RecordBatch) -> list[pa.Array]:
        texts = piece[text_col]
        scanned = zip(texts.to_pylist(), may_hold_secrets(texts))
        return [pa.array([[dict(zip(names, s)) for s in scan_text(text)] if worth else [] for text, worth in scanned], kind)]

    return add_columns(docs, find, FIELDS, keep, text_col)


def redact_secrets(docs: DataFrame, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """The same rows with the value of every secret replaced by `mark`; texts without secrets, and null ones, stay as they are.

    A text is judged by itself: equal texts, repeated rows among them, change alike in any corpus.
    """

    def redact(piece: pa.RecordBatch) -> list[pa.Array]:
        texts = []
        for text, worth in zip(piece[text_col].to_pylist(), may_hold_secrets(piece[text_col])):
            parts, at = [], 0
            for _, _, end, value, _ in sorted(scan_text(text) if worth else [], key=lambda s: s[3]):
                if value >= at:
                    parts += [text[at:value], mark]
                at = max(at, end)
            texts.append("".join(parts) + text[at:] if parts else text)
        return [pa.array(texts, pa.string())]

    return add_columns(docs, redact, f"`{text_col}` string", docs.columns, text_col).select(*docs.columns)
