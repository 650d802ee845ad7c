"""Parse outcomes for raw lines. Each line has exactly one outcome."""

LOADED = "loaded"
HEADER = "header"
BLANK = "blank"

MALFORMED = "malformed"
MISSING_ID = "missing_id"
MISSING_LABEL = "missing_label"
BAD_NUMBER = "bad_number"

# Lines with these outcomes fail a strict load and are quarantined by a lenient load.
BAD_OUTCOMES = (MALFORMED, MISSING_ID, MISSING_LABEL, BAD_NUMBER)
