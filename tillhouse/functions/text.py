"""Column functions for parsing and formatting strings. Literals are parsed as data and never executed."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions import ColumnOrName, as_column, bind_once

# Maps each vote key in a listing's rating literal to its star value.
STAR_RATINGS = {
    "five_stars": 5,
    "four_stars": 4,
    "three_stars": 3,
    "two_stars": 2,
    "one_star": 1,
}
# Upper bound assumed for an open-ended age range such as "55+".
MAX_AGE = 80
KILOBYTE = 1024
MEGABYTE = 1024 * 1024

_JSON_PARSE_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowUnquotedControlChars": "true",
    "allowNonNumericNumbers": "false",
}


def plain_decimal(text: ColumnOrName) -> Column:
    """Parse a plain decimal (optional minus sign, digits, optional fraction) as a double; otherwise return null."""
    text = as_column(text)
    return F.when(text.rlike(r"^-?\d+(\.\d+)?\z"), text.try_cast("double"))


def currency_amount(text: ColumnOrName) -> Column:
    """Parse the amount in a string such as ``$1.50``, skipping the first character whatever it is. Defaults to 0."""
    digits = F.regexp_extract(text, r"(?s)^.(\d+(\.\d+)?)\z", 1)
    return F.when(digits != "", digits.try_cast("double")).otherwise(0.0)


def _parse_literal(text: ColumnOrName, schema: str, closing_bracket: str) -> Column:
    """Parse a list or dict literal with single or double quotes. Return null if it is incomplete."""
    text = as_column(text)
    is_complete = F.btrim(text, F.lit(" \t\r\n")).endswith(closing_bracket)
    return F.from_json(F.when(is_complete, text), schema, _JSON_PARSE_OPTIONS)


def first_of_list(text: ColumnOrName) -> Column:
    """Return the first element of a list literal such as ``['Toys', 'Puzzles']``."""
    return F.get(_parse_literal(text, "array<string>", "]"), 0)


def mean_rating(text: ColumnOrName) -> Column:
    """Return the mean rating from a literal of vote counts, or 0 without votes. Unknown keys count as zero stars."""

    def weighted_mean(votes: Column) -> Column:
        total_stars = sum(
            F.coalesce(votes[key], F.lit(0.0)) * stars
            for key, stars in STAR_RATINGS.items()
        )
        total_votes = F.aggregate(
            F.array_compact(F.map_values(votes)), F.lit(0.0), lambda acc, x: acc + x
        )
        return F.try_divide(total_stars, total_votes)

    return F.coalesce(
        bind_once(_parse_literal(text, "map<string,double>", "}"), weighted_mean),
        F.lit(0.0),
    )


def parse_age_range(age_range: ColumnOrName) -> tuple[Column, Column]:
    """Return the lower and upper bounds of an age range: ``18-25`` gives 18 and 25, ``55+`` gives 55 and 80."""
    numbers = F.regexp_extract_all(age_range, F.lit(r"\d+"), 0)
    count = F.size(numbers)
    upper_bound = F.when(count == 2, F.get(numbers, 1).try_cast("int")).when(
        count > 0, MAX_AGE
    )
    return F.get(numbers, 0).try_cast("int"), upper_bound


def normalize_name(text: ColumnOrName) -> Column:
    """Trim and lowercase a name."""
    return F.lower(F.trim(text))


def normalize_label(text: ColumnOrName) -> Column:
    """Normalize a label for similarity matching: lowercase, replace each non-alphanumeric with a space, and trim."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]", " "))


def path_root(path: ColumnOrName) -> Column:
    """Return the first segment of a category path ``A > B > C``, untrimmed."""
    return F.substring_index(path, ">", 1)


def path_leaf(path: ColumnOrName) -> Column:
    """Return the last segment of a category path ``A > B > C``, untrimmed."""
    return F.substring_index(path, ">", -1)


def size_text(size_bytes: ColumnOrName) -> Column:
    """Format a byte count as a human-readable size: ``512 B``, ``1.5 KB`` or ``2.0 MB``."""
    size = as_column(size_bytes)

    def format_in_unit(unit_bytes: int, suffix: str) -> Column:
        return F.format_string(f"%.1f {suffix}", F.bround(size / unit_bytes, 1))

    return (
        F.when(size < KILOBYTE, F.format_string("%d B", size))
        .when(size < MEGABYTE, format_in_unit(KILOBYTE, "KB"))
        .otherwise(format_in_unit(MEGABYTE, "MB"))
    )
