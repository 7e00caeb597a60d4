"""Reader and writer options that round-trip strings losslessly and fail on malformed records."""

# Standard CSV: a header row, with quotes inside a field escaped by doubling.
CSV_DIALECT = {"header": True, "escape": '"', "encoding": "UTF-8"}

# Parquet v2 delta-encodes sequential ids very compactly. Ids that repeat on every line of a
# document would default to dictionary encoding, which is several times larger, so it is disabled.
COMPACT_PARQUET = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary#document_num": "false",
    "parquet.enable.dictionary#order_ref": "false",
}

WRITE_OPTIONS = {
    "parquet": COMPACT_PARQUET,
    "text": {},
    "json": {},
    "csv": {
        **CSV_DIALECT,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}

READ_OPTIONS = {
    "parquet": {},
    "text": {},
    "json": {"mode": "FAILFAST"},
    "csv": {**CSV_DIALECT, "multiLine": True, "mode": "FAILFAST"},
}
