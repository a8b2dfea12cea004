"""Column expressions for parsing and normalizing product names and URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    coalesce,
    concat,
    concat_ws,
    left,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    sort_array,
    transform,
    trim,
    when,
    xxhash64,
)

# Unicode whitespace plus the separators U+001C to U+001F. The ideographic space has the highest code point of these.
WHITESPACE = "".join(
    filter(str.isspace, map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1)))
)

# The retailer's product identifier, as it appears in the product URL.
PART_NUMBER_PATTERN = "[0-9]{7,8}"

# Capture groups: optional pack count, size per pack, and unit.
PACK_SIZE_PATTERN = r"(?i)(?<![a-z0-9.])(?:([0-9]+) *[x×] *)?([0-9]+(?:\.[0-9]+)?) *(ml|l|g|kg)(?![a-z0-9])"


def strip(text: Column) -> Column:
    """Strip leading and trailing whitespace. Spark's ``trim`` removes plain spaces only."""
    return btrim(text, lit(WHITESPACE))


def part_number(url: Column) -> Column:
    """Return the first part number in a URL, or null if there is none."""
    return regexp_substr(url, lit(PART_NUMBER_PATTERN))


def words(text: Column) -> Column:
    """Tokenize text into a sorted array of distinct, lowercase alphanumeric tokens."""
    tokens = regexp_extract_all(text, lit(r"[\p{L}\p{Nd}]+"), 0)
    return sort_array(array_distinct(transform(tokens, lambda token: lower(token))))


def name_key(name: Column) -> Column:
    """Normalize a name's case and whitespace, returning null if the result is empty."""
    return nullif(trim(regexp_replace(lower(name), r"\s+", " ")), lit(""))


def pack_quantity(name: Column) -> Column:
    """Return a name's first pack size in ml or g, e.g. 1000 for ``2 x 0.5L``, or null if missing or zero."""
    pack_count = coalesce(
        regexp_extract(name, PACK_SIZE_PATTERN, 1).try_cast("double"), lit(1.0)
    )
    # Scale by appending an exponent instead of multiplying the double, so 1.1 kg is exactly 1100 g.
    exponent = when(
        regexp_extract(name, PACK_SIZE_PATTERN, 3).rlike("(?i)^(l|kg)"), "e3"
    ).otherwise("")
    pack_size = concat(regexp_extract(name, PACK_SIZE_PATTERN, 2), exponent).try_cast(
        "double"
    )
    return nullif(pack_count * pack_size, lit(0.0))


def pack_unit(name: Column) -> Column:
    """Return the unit of :func:`pack_quantity` (``ml`` or ``g``), or null if the quantity is null."""
    unit = when(
        regexp_extract(name, PACK_SIZE_PATTERN, 3).rlike("(?i)l"), "ml"
    ).otherwise("g")
    return when(pack_quantity(name).isNotNull(), unit)


def folder_name(text: Column) -> Column:
    """Build a readable, filesystem-safe folder name with a hash suffix to avoid collisions."""
    slug = left(regexp_replace(text, "[^A-Za-z0-9]+", "-"), lit(60))
    return concat_ws("-", slug, F.hex(xxhash64(text)))
