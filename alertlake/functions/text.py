"""Text expressions: place names, coordinates and searches."""

from . import quote

# Leading or trailing whitespace, Unicode spaces and tabs included.
EDGE_SPACE = r"(?U)^[\s\p{Z}]+|[\s\p{Z}]+$"

# Separator between a place and its district.
DISTRICT_SEPARATOR = " - "

LATITUDE_PATTERN = r"\(([^,]+),"
LONGITUDE_PATTERN = r"^[^,]*,\s*([^)]+)\)"


def strip_edges(x: str) -> str:
    """``x`` without leading and trailing whitespace of any script."""
    return f"regexp_replace({x}, {quote(EDGE_SPACE)}, '')"


def base_city_name(x: str) -> str:
    """Place name before the first `` - `` (a bare hyphen does not split), trimmed."""
    return strip_edges(f"substring_index({x}, {quote(DISTRICT_SEPARATOR)}, 1)")


def place_list(x: str) -> str:
    """The distinct places of a comma-separated text, each with single spaces, trimmed and not empty."""
    place = f"trim(regexp_replace(p, {quote(r'(?U)[\s\p{Z}]+')}, ' '))"
    return f"array_distinct(filter(transform(split({x}, ','), p -> {place}), p -> p <> ''))"


def _coordinate(x: str, pattern: str, what: str) -> str:
    m = f"{strip_edges(f'regexp_extract({x}, {quote(pattern)}, 1)')}"
    return (f"CASE WHEN {x} RLIKE {quote(pattern)} THEN coalesce(try_cast({m} AS DOUBLE), "
            f"raise_error(concat('location has a non-numeric {what}: ', {x}))) END")


def parse_latitude(x: str) -> str:
    """Number between ``(`` and the first ``,``; NULL on no match, an error if not numeric."""
    return _coordinate(x, LATITUDE_PATTERN, "latitude")


def parse_longitude(x: str) -> str:
    """Number after the first ``,`` and blanks, up to ``)``; NULL on no match."""
    return _coordinate(x, LONGITUDE_PATTERN, "longitude")


def regex_search(x: str, pattern: str | None) -> str | None:
    """Case-insensitive (Unicode) regex containment; None means no filter."""
    if not pattern:
        return None
    return f"coalesce({x} RLIKE {quote('(?iu)' + pattern)}, false)"


def literal_pattern(needle: str) -> str:
    """A regular expression matching ``needle`` literally."""
    return "\\Q" + needle.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def literal_search(x: str, needle: str | None) -> str | None:
    """Case-insensitive (Unicode) literal containment; None means no filter."""
    if not needle:
        return None
    return regex_search(x, literal_pattern(needle))
