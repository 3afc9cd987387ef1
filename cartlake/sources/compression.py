"""Writer options for compressed CSV and JSON Lines. Readers infer the codec from the extension."""

COMPRESSED_TEXT_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    # Gzip is not splittable, so cap the file size to bound the work of each read task.
    "maxRecordsPerFile": 500_000,
}
