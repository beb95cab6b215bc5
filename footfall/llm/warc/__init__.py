"""Web archives (WARC) compressed with Zstandard: a dictionary in a leading skippable frame, then a frame per record."""
