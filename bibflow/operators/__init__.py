"""Table-level operators: cleaning, record building, conversion status and audits."""
