"""Value parsing, bucketing and text rendering of numbers."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

# Sentinel the tract file uses for a suppressed (withheld) score.
SUPPRESSED_SCORE = -999.0

# Vulnerability bucket cuts and labels: below 0.33 Low, below 0.66 Moderate, else High.
SCORE_CUTS = (0.33, 0.66)
SCORE_LABELS = ("Low", "Moderate", "High")
UNKNOWN_LABEL = "Unknown"

# Engagement band cuts and labels: below 0.5 Low, below 0.8 Medium, else High.
BAND_CUTS = (0.5, 0.8)
BAND_LABELS = ("Low", "Medium", "High")

_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_rate(text: Column | str) -> Column:
    """Read a rate given as text: white space around it is ignored.

    A decimal number becomes a DOUBLE, ``NaN`` becomes NaN and anything else
    (``N/A``, ``''``, ``NULL``, ``82%``) is NULL. No clamping or scaling.
    """
    stripped = F.regexp_replace(_col(text), r"^\s+|\s+$", "")
    return (F.when(stripped.rlike(_DECIMAL_TEXT), stripped.try_cast("double"))
            .when(stripped == "NaN", F.lit(float("nan"))))


def epoch_to_timestamp(seconds: Column | str) -> Column:
    """Epoch seconds to a timestamp, without going through local-time text."""
    return F.timestamp_seconds(_col(seconds))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    seconds = F.unix_seconds(_col(ts).cast("timestamp"))
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """The full UTC hour in which a timestamp lies, whatever the session time zone."""
    seconds = F.unix_seconds(_col(ts).cast("timestamp"))
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with a costly ``value`` computed once a row however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


_JSON_OPTIONS = {"allowNonNumericNumbers": "false"}


def json_object(text: Column, schema: StructType) -> Column:
    """The fields of a text that is one JSON object and nothing else; any other text is NULL.

    A plain read would accept an object followed by other text. So the text is read as the first
    of two list elements, the second of which carries the text's hash: only a text that ends where
    its object ends leaves exactly these two. Non-numeric numbers such as "NaN" do not fit a
    numeric field.
    """
    pairs = ArrayType(StructType([*schema.fields, StructField("end_of_text", StringType())]))

    def read(text: Column) -> Column:
        digest = F.hex(F.xxhash64(text))
        pair = F.from_json(F.concat(F.lit("["), text, F.lit(',{"end_of_text":"'), digest, F.lit('"}]')),
                           pairs, _JSON_OPTIONS)
        return computed_once(pair, lambda found: F.when(
            (F.size(found) == 2) & (F.get(found, F.lit(1))["end_of_text"] == digest), found[0]))

    # Dropping a field names what it is dropped from once for each other field.
    return computed_once(computed_once(text, read), lambda whole: whole.dropFields("end_of_text"))


def json_records(text: Column) -> Column:
    """The elements of a text that is one JSON list, as maps of texts; any other text is NULL.

    An element that is no object is NULL. Values that are not strings are given as JSON text. A name that an object repeats comes as
    often in its map.
    """
    digest = F.hex(F.xxhash64(text))
    records = ArrayType(MapType(StringType(), StringType()))
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(',[{"end_of_text":"'), digest, F.lit('"}]]')),
                       ArrayType(records), _JSON_OPTIONS)
    alone = (F.size(pair) == 2) & (F.get(F.get(pair, F.lit(1)), F.lit(0))["end_of_text"] == digest)
    # A list that holds other things too can't be read as maps: its elements are then read one by one.
    mixed = F.from_json(F.concat(F.lit("["), text, F.lit(',["'), digest, F.lit('"]]')),
                        ArrayType(ArrayType(StringType())), _JSON_OPTIONS)
    mixed_alone = (F.size(mixed) == 2) & (F.get(F.get(mixed, F.lit(1)), F.lit(0)) == digest)

    def record(element: Column) -> Column:
        # A string that holds an object's text stands in quotes, with its own ones escaped.
        escaped = F.replace(F.replace(element, F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('\\"'))
        quoted = text.contains(F.concat(F.lit('"'), escaped, F.lit('"')))
        return F.when(F.json_object_keys(element).isNotNull() & ~quoted,
                      F.from_json(element, MapType(StringType(), StringType())))

    return F.coalesce(F.when(alone, pair[0]), F.when(mixed_alone, F.transform(mixed[0], record)))


# JSON readers write numbers anew (0.50 becomes 0.5). A number outside strings becomes a string that
# begins with a character that no text may hold, which keeps it as written until it is unmarked.
_MARK = "\ufdd0"
_JSON_NUMBER = (r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
                r"(-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)")


def mark_json_numbers(text: Column) -> Column:
    """A JSON text whose numbers keep their form when read as text; see ``unmark_json_numbers``."""
    return F.regexp_replace(text, _JSON_NUMBER, f'$1"{_MARK}$2"')


def unmark_json_numbers(value: Column) -> Column:
    """A value read from a marked JSON text, with its numbers as they were written."""
    plain = F.regexp_replace(F.regexp_replace(value, f'"{_MARK}([^"]*)"', "$1"), f"^{_MARK}", "")
    return F.when(value.contains(_MARK), plain).otherwise(value)


def audit_timestamp(clock=None) -> Column:
    """The load or ingest time: a supplied fixed value, or the query's current time."""
    if clock is None:
        return F.current_timestamp()
    return F.lit(clock).cast("timestamp")


def mask_suppressed(score: Column | str, sentinel: float = SUPPRESSED_SCORE) -> Column:
    """Turn the suppression sentinel into NULL."""
    c = _col(score)
    return F.when(c == F.lit(sentinel), F.lit(None).cast("double")).otherwise(c.cast("double"))


def _cut_chain(value: Column, cuts: Sequence[float], labels: Sequence[str],
               unknown: Column) -> Column:
    if len(labels) != len(cuts) + 1:
        raise ValueError("labels must be one more than cuts")
    expr = F.when(value.isNull(), unknown)
    for cut, label in zip(cuts, labels[:-1]):
        expr = expr.when(value < F.lit(cut), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def score_bucket(score: Column | str, cuts: Sequence[float] = SCORE_CUTS,
                 labels: Sequence[str] = SCORE_LABELS,
                 unknown: str = UNKNOWN_LABEL) -> Column:
    """Vulnerability bucket: NULL is Unknown, then exclusive upper cuts."""
    return _cut_chain(_col(score), cuts, labels, F.lit(unknown))


def band(rate: Column | str, cuts: Sequence[float] = BAND_CUTS,
         labels: Sequence[str] = BAND_LABELS, unknown: str = UNKNOWN_LABEL) -> Column:
    """Engagement band: NULL or NaN is Unknown, then exclusive upper cuts."""
    c = _col(rate)
    return F.when(F.isnan(c), F.lit(unknown)).otherwise(
        _cut_chain(c, cuts, labels, F.lit(unknown)))


def score_text(score: Column | str, decimals: int = 4, missing: str = "n/a") -> Column:
    """A number with exactly ``decimals`` decimals for use in a sentence; NULL as ``n/a``."""
    c = _col(score)
    # format_string renders a NULL argument as the text "null", so test it first.
    return F.when(c.isNull(), F.lit(missing)).otherwise(F.format_string(f"%.{decimals}f", c))


def decimal_text(value: Column | str, scale: int) -> Column:
    """A number as plain decimal text with a fixed scale (no exponent); NULL when it
    does not fit a DECIMAL(38, scale)."""
    return _col(value).try_cast(f"decimal(38,{scale})").cast("string")


def _plain_text(text: Column) -> Column:
    pattern = r"^(-?)([0-9]+)(?:\.([0-9]*))?[eE]([+-]?[0-9]+)$"
    sign = F.regexp_extract(text, pattern, 1)
    whole = F.regexp_extract(text, pattern, 2)
    digits = F.regexp_replace(F.concat(whole, F.regexp_extract(text, pattern, 3)), "0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    point = F.length(whole) + F.regexp_extract(text, pattern, 4).cast("int")
    size = F.length(digits)
    return (F.when(point <= 0, F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -point), digits))
            .when(point >= size, F.concat(sign, digits, F.repeat(F.lit("0"), point - size),
                                           F.lit(".0")))
            .otherwise(F.concat(sign, F.substr(digits, F.lit(1), point), F.lit("."),
                                F.substr(digits, point + 1, size - point))))


def _plain_from_scientific(text: Column) -> Column:
    """Rewrite scientific text ('-1.25E-10', '5e-324') without an exponent. The text is
    bound once as a lambda argument, so it is computed once however often it is used."""
    return F.get(F.transform(F.array(text), _plain_text), 0)


def _shortest_scientific(c: Column) -> Column:
    """Scientific text of a double with the fewest significant digits (1 to 17) that
    reads back to the same double. The JVM's own double text is not always the
    shortest (it prints 4.9E-324 for 5e-324), so each digit count is tried in turn;
    17 digits always read back."""
    texts = F.transform(F.sequence(F.lit(0), F.lit(16)), lambda p: F.printf(
        F.concat(F.lit("%."), p.cast("string"), F.lit("e")), c))
    return F.get(F.filter(texts, lambda t: t.cast("double") == c), 0)


def shortest_decimal_text(value: Column | str, max_scale: int = 24) -> Column:
    """The shortest decimal text (at least one decimal) that reads back to the same double.

    Written without an exponent; NaN prints as ``nan``. The scale is the smallest one,
    from 1 up, at which rounding gives back the value.
    """
    c = _col(value).cast("double")
    options = [F.when(F.round(c, s) == c, decimal_text(c, s)) for s in range(1, max_scale + 1)]
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(F.isnan(c), F.lit("nan"))
            .when(c.cast("string") == "-0.0", F.lit("-0.0"))
            .otherwise(F.coalesce(*options, _plain_from_scientific(_shortest_scientific(c)))))


def response_rate(responses: Column | str, eligible: Column | str) -> Column:
    """Responses divided by the eligible population; NULL when the population is 0."""
    return F.try_divide(_col(responses).cast("double"), _col(eligible).cast("double"))


MEAN_SCALE = 20


def exact_mean(value: Column | str, scale: int = MEAN_SCALE) -> Column:
    """Mean of the non-NULL values, independent of summation order.

    Values are rounded to ``scale`` decimals and summed as DECIMAL(38, ``scale``), which gives the
    same for any partitioning, and the sum is divided once as a double. Equal means
    therefore compare equal, which ranks and tie-breaks rely on. NaN in the group gives NaN; no
    value gives NULL; a group with a value too large for the decimal has the plain floating
    mean, whose last digits depend on the order.
    """
    c = _col(value).cast("double")
    finite = F.when(~F.isnan(c), c)
    exact = finite.try_cast(f"decimal(38,{scale})")
    mean = F.try_divide(F.sum(exact).cast("double"), F.count(exact).cast("double"))
    return (F.when(F.max(F.isnan(c).cast("int")) == 1, F.lit(float("nan")))
            .when(F.count(exact) != F.count(finite), F.avg(c))
            .otherwise(mean))
