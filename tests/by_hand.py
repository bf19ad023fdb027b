"""Pure-Python reference implementations used to verify the distributed ingestion logic."""

import re
from datetime import datetime

_INTEGER_PATTERN = r"(-?[0-9]{1,18})"
_FLAT_LINE_PATTERN = re.compile(
    rf"{_INTEGER_PATTERN},{_INTEGER_PATTERN},{_INTEGER_PATTERN},([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})?"
)


def flatten_lines(lines):
    """Yield (file name, line number, flat line) for each non-header line.

    The flat line is None if no header precedes it in the same file.
    """
    trimmed = sorted(
        (name, line_no, text.strip(" \t\r")) for name, line_no, text in lines
    )
    headers = [row for row in trimmed if row[2][-1:] == ":"]
    for name, line_no, text in sorted(set(trimmed) - set(headers)):
        preceding_headers = [
            header
            for file, header_line_no, header in headers
            if file == name and header_line_no < line_no
        ]
        yield name, line_no, (
            f"{re.sub(':', '', preceding_headers[-1])},{text}"
            if preceding_headers
            else None
        )


def parse_flat_line(flat_line):
    """Parse a flat line into (movie ID, user ID, rating, date), or return None if malformed."""
    match = _FLAT_LINE_PATTERN.fullmatch(flat_line or "")
    try:
        rating_date = match and match[4] and datetime.fromisoformat(match[4])
    except ValueError:
        return None
    return match and (*map(int, match.groups()[:3]), rating_date)


def _parse_lines(lines):
    """Yield (file name, line number, parsed values or None) for each non-header line.

    Fields are counted before flattening so that commas in a header can't mask missing fields.
    """
    three_field_positions = {
        (name, line_no) for name, line_no, text in lines if text.count(",") == 2
    }
    for name, line_no, line in flatten_lines(lines):
        yield name, line_no, (
            parse_flat_line(line) if (name, line_no) in three_field_positions else None
        )


def get_valid_ratings(lines):
    return [(name, *values) for name, _, values in _parse_lines(lines) if values]


def get_rejected_positions(lines):
    return [
        (name, line_no) for name, line_no, values in _parse_lines(lines) if not values
    ]
