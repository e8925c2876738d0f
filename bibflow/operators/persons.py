"""Groups mentions of authors into persons by their names and the co-authors they share, without comparing mentions pairwise."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibflow.operators.components import connected_components
from bibflow.workspace import new_run_folder, write_step

MENTION = ["seq", "ordinal"]
#: How many mentions a task holds, about, and how many pairs of a mention and a co-author it looks at together.
BLOCK_MENTIONS, PAIRS_AT_ONCE = 50_000, 1_000_000
MATCHES = pa.schema([
    ("seq", pa.int64()), ("ordinal", pa.int32()), ("to_seq", pa.int64()), ("to_ordinal", pa.int32()), ("low", pa.string()), ("high", pa.string())])


def _codes(table: pa.Table, *columns: str) -> np.ndarray:
    """A number for each row, the same where the columns agree."""
    code = np.zeros(table.num_rows, np.int64)
    for column in columns:
        own = np.asarray(table[column].combine_chunks().dictionary_encode().indices).astype(np.int64)
        code = np.unique(code * (own.max(initial=0) + 1) + own, return_inverse=True)[1]
    return code


def _join_groups(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Unite the groups of a and b, where `group` gives each row the least row of its group."""
    while len(a := a[(apart := group[a] != group[b])]):
        b = b[apart]
        x, y = group[a], group[b]
        group = group.copy()
        np.minimum.at(group, np.maximum(x, y), np.minimum(x, y))
        while (group[group] != group).any():
            group = group[group]
    return group


def _least_elsewhere(key: np.ndarray, value: np.ndarray, work: np.ndarray, asked: np.ndarray, asking: np.ndarray, none: int) -> np.ndarray:
    """For each `asked` key the least value that it has on another work than the `asking` one, or `none`."""
    if not len(key):
        return np.full(len(asked), none)
    order = np.lexsort((value, key))
    key, value, work = key[order], value[order], work[order]
    keys, start, place = np.unique(key, return_index=True, return_inverse=True)
    following = np.minimum.reduceat(np.where(work != work[start][place], value, none), start)
    at = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
    return np.where(keys[at] != asked, none, np.where(work[start][at] != asking, value[start][at], following[at]))


def _match_block(peers: pa.Table, mentions: pa.Table) -> pa.Table:
    """What the peers of a block tell of its mentions: the least mention that each one hangs together with, and the extreme ORCIDs that match it.

    Only mentions that share a peer, their last word and their initial can match. Among these, mentions with one first word match wherever their works
    differ, and so do those with a bare initial and those with any one longer word. Such a set hangs together as soon as it spans two works.
    """
    if not peers.num_rows or not mentions.num_rows:
        return MATCHES.empty_table()
    mentions = mentions.sort_by([(c, "ascending") for c in MENTION])
    work, ordinal = np.asarray(mentions["seq"]), np.asarray(mentions["ordinal"])
    alike, named = _codes(mentions, "last", "initial"), _codes(mentions, "last", "first")
    bare, known = np.asarray(mentions["bare"]), np.asarray(mentions["orcid"].is_valid())
    orcids, orcid = np.unique(np.asarray(mentions["orcid"].fill_null("")).astype(object), return_inverse=True)
    none, size = len(orcids), len(work) + 1
    low, high, group = np.full(len(work), none), np.full(len(work), none), np.arange(len(work))

    peers = peers.sort_by("peer")
    peer, of_work = _codes(peers, "peer"), np.asarray(peers["seq"])
    alone = _codes(pa.table({"name": pa.chunked_array([*peers["peer"].chunks, *mentions["name"].chunks])}), "name")
    alone, name = np.where(np.asarray(peers["n"]) == 1, alone[:len(peer)], -1), alone[len(peer):]
    first, last = np.searchsorted(work, of_work), np.searchsorted(work, of_work, "right")
    chunk = np.cumsum(last - first) // PAIRS_AT_ONCE
    chunk = chunk[np.searchsorted(peer, peer)]  # a peer's works stay together
    for rows in np.split(np.arange(len(peer)), np.flatnonzero(np.diff(chunk)) + 1):
        n = (last - first)[rows]
        row = np.repeat(rows, n)
        m = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n) + first[row]
        further = alone[row] != name[m]
        row, m = row[further], m[further]
        within, whole = peer[row] * size + named[m], peer[row] * size + alike[m]

        # A bare initial agrees with every name that begins so, a longer word with itself and with its initial.
        k, u = known[m], ~known[m]
        initial = k & bare[m]
        for found, value in ((low, orcid), (high, none - 1 - orcid)):
            least = lambda key, of, asks: _least_elsewhere(key[of], value[m[of]], work[m[of]], key[asks], work[m[asks]], none)
            for key, of, asks in ((whole, k, u & bare[m]), (within, k, u & ~bare[m]), (whole, initial, u & ~bare[m])):
                np.minimum.at(found, m[asks], least(key, of, asks))

        order = np.lexsort((m[u], within[u]))
        m, within, whole = m[u][order], within[u][order], whole[u][order]
        if not len(m):
            continue
        _, start, place = np.unique(within, return_index=True, return_inverse=True)
        ends = np.append(start[1:], len(m)) - 1
        least, from_work, to_work, is_bare = m[start], work[m[start]], work[m[ends]], bare[m[start]]
        spans = (from_work != to_work)[place]
        group = _join_groups(group, m[spans], least[place][spans])
        # A bare initial and a longer word hang together, with all of their kind, if they are on two works between them.
        heads, at = whole[start][is_bare], np.flatnonzero(is_bare)
        order = np.argsort(heads)
        heads, at = heads[order], at[order]
        if len(heads):
            to = np.minimum(np.searchsorted(heads, whole[start]), len(heads) - 1)
            other = at[to]
            both = (heads[to] == whole[start]) & ~is_bare & (np.minimum(from_work, from_work[other]) != np.maximum(to_work, to_work[other]))
            joined = np.zeros(len(start), bool)
            joined[both], joined[other[both]] = True, True
            group = _join_groups(group, np.append(m[joined[place]], least[both]), np.append(least[place][joined[place]], least[other[both]]))
    told = np.flatnonzero((group != np.arange(len(work))) | (low < none))
    names = np.append(orcids, None)
    high = np.where(high < none, none - 1 - high, none)
    return pa.table([work[told], ordinal[told], work[group[told]], ordinal[group[told]], names[low[told]], names[high[told]]], MATCHES)


def match_mentions(mentions: DataFrame) -> DataFrame:
    """Links between mentions without ORCID that connect the same ones as if every two that match were linked, and the ORCIDs that match them.

    A mention has a row for each block of co-authors that tells something of it: the least mention it hangs together with there (itself, if none), and
    the least and the greatest ORCID. Works with a thousand authors have a million pairs of a mention and a co-author, so these pairs are never
    shuffled: mentions are dealt out by their names, co-authors by theirs, and each task looks at the pairs of two blocks. Names that only
    one work has can't match any and are left out before.
    """
    first = F.element_at("words", 1)
    named = mentions.select(
        *MENTION, "orcid", F.array_join("words", " ").alias("name"), F.element_at("words", -1).alias("last"), first.alias("first"),
        F.when(first.rlike(r"^\p{L}"), F.substring(first, 1, 1)).otherwise(first).alias("initial"))
    named = write_step(named.withColumn("bare", F.col("first") == F.col("initial")), new_run_folder(mentions.sparkSession, "persons"))
    several = F.min("seq") != F.max("seq")
    peers = named.groupBy("seq", "name").agg(F.count("*").alias("n"))
    peers = peers.join(peers.groupBy("name").agg(several.alias("_s")).where("_s"), "name", "left_semi").withColumnRenamed("name", "peer")
    alike = named.join(named.groupBy("last", "initial").agg(several.alias("_s")).where("_s"), ["last", "initial"], "left_semi")

    blocks = max(1, -(-named.count() // BLOCK_MENTIONS))
    sides = max(1, round(blocks**0.5))
    peers = peers.withColumn("peers", F.pmod(F.xxhash64("peer"), F.lit(sides)))
    alike = alike.withColumn("names", F.pmod(F.xxhash64("last", "initial"), F.lit(sides)))
    left = peers.join(alike.select("seq", "names").distinct(), "seq")
    right = alike.join(peers.select("seq", "peers").distinct(), "seq")
    left, right = (side.toDF(*side.columns).groupBy("peers", "names") for side in (left, right))
    return left.cogroup(right).applyInArrow(_match_block, "seq bigint, ordinal int, to_seq bigint, to_ordinal int, low string, high string")


def group_persons(mentions: DataFrame) -> DataFrame:
    """The person of each mention without an ORCID: seq, ordinal, person (its least seq and ordinal) and orcid.

    `mentions` has seq, ordinal, orcid (null where unknown) and words, the words of the name in order. Two mentions match when they are
    on different works, their names agree (equal last words; equal first words, or one the initial of the other) and another
    author's name is on both works. Persons are chains of matches. The ORCID is the only one on matching mentions, else null.
    """
    mentions = mentions.where(F.size("words") > 0)
    matches = write_step(match_mentions(mentions), new_run_folder(mentions.sparkSession, "persons"))
    links = matches.select(F.struct(*MENTION).alias("a"), F.struct(F.col("to_seq").alias("seq"), F.col("to_ordinal").alias("ordinal")).alias("b"))
    persons = connected_components(links).select("node.*", F.col("component").alias("person"))
    persons = mentions.where("orcid IS NULL").select(*MENTION).join(persons, MENTION, "left").withColumn("person", F.coalesce("person", F.struct(*MENTION)))
    found = persons.join(matches.where("low IS NOT NULL"), MENTION).groupBy("person").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    return persons.join(found, "person", "left").select(*MENTION, "person", F.when(F.col("low") == F.col("high"), F.col("low")).alias("orcid"))
