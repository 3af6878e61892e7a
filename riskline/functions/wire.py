"""The intake message format: seven typed fields in a UTF-8 JSON object.

Decoding follows Spark's permissive JSON reader: keys match exactly, extra
keys are ignored, and a field whose JSON value its type rejects becomes null
without affecting the others. Integer fields take only JSON integers, the
glucose field any JSON number, and text fields a JSON string as is or any
other value as its JSON text. Values that are not valid UTF-8 decode to all
nulls.
"""

from pyspark.sql import Column, functions as F, types as T

from riskline.functions.text import is_missing
from riskline.schemas import TEXT_FIELDS, WIRE, WIRE_FIELDS

_AS_TEXT_MAP = T.MapType(T.StringType(), T.StringType())
#: Number text that senders of text mean as a number: no exponent, and digits around a point.
PLAIN_NUMBER = r"^[+-]?[0-9]+([.][0-9]+)?\z"
#: JSON has no single-quoted strings.
_STRICT = {"allowSingleQuotes": "false"}


def _text(value: Column) -> Column:
    return value.cast("string")


def decode_wire(value: Column) -> Column:
    """Parse a binary message value into a struct of the seven wire fields.

    The struct is null when the value is not valid UTF-8; a value that is not
    a JSON object gives a struct of nulls. Select the fields in a later
    projection with :func:`wire_fields` so that each message is parsed once.
    """
    return _only_object(value, WIRE)


def _only_object(value: Column, kind: T.DataType) -> Column:
    """The JSON object that is all there is in ``value``, read as ``kind``.

    The JSON reader stops at the end of the first value. Inside an array, text after the object is an error or another
    element, so it shows.
    """
    text = _text(value)
    found = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(kind), _STRICT)
    # Named in a lambda, the array is parsed once for both its size and its element.
    only = F.transform(F.array(found), lambda objects: F.when(F.size(objects) == 1, F.get(objects, F.lit(0))))
    return F.when(F.is_valid_utf8(text), F.get(only, F.lit(0)))


def wire_fields(decoded: Column, value: Column) -> list:
    """The seven typed fields of a :func:`decode_wire` struct, as named columns.

    Spark reads the strings "NaN" and "Infinity" into a double field, but
    only a bare ``NaN``, ``Infinity`` or ``-Infinity`` counts, and it rewrites
    numbers in text fields (``28.10`` as 28.1). Both show in the message text,
    which is searched only where a field holds such a value.
    """
    text = _text(value)

    def typed(name: str) -> Column:
        # The quote comes first, so that the search for it skips all other characters quickly.
        field, at = decoded[name], rf'"(?<!\\"){name}"\s*:\s*'
        if name == "avg_glucose_level":
            special = F.isnan(field) | (F.abs(field) == F.lit(float("inf")))
            return F.when(special & ~text.rlike(at + "(NaN|-?Infinity)"), F.lit(None).cast("double")).otherwise(field)
        if name not in TEXT_FIELDS:
            return field
        number = F.regexp_extract(text, at + "(-?[0-9][0-9.eE+-]*)", 1)
        # A number sent as text has no bare number to find; casting "" would cost an exception for every message.
        same = (number != "") & (number.try_cast("double") == field.try_cast("double"))
        return F.when(field.rlike("^-?[0-9]") & same, number).otherwise(field)

    return [typed(name).alias(name) for name in WIRE_FIELDS]


def json_entries(value: Column) -> Column:
    """The message as a map of key to JSON text; null unless a UTF-8 JSON object.

    A key sent with JSON null maps to null, so presence and nullness can be
    told apart. Compute it once per row and pass it to :func:`wire_field_status`.
    """
    return _only_object(value, _AS_TEXT_MAP)


def typed_json(value: Column) -> Column:
    """The message as a variant, in which every value keeps its JSON type; null if it is not UTF-8 JSON."""
    text = _text(value)
    return F.when(F.is_valid_utf8(text), F.try_parse_json(text))


def lenient_number(message: Column, field: str) -> Column:
    """A field of a :func:`typed_json` message as a double if it is a number or text of a plain one, else null."""
    kind = F.schema_of_variant(F.try_variant_get(message, f"$.{field}", "variant"))
    text = F.trim(F.try_variant_get(message, f"$.{field}", "string"))
    return (F.when(kind.rlike("^(BIGINT|DECIMAL|DOUBLE)"), F.try_variant_get(message, f"$.{field}", "double"))
            .when((kind == "STRING") & text.rlike(PLAIN_NUMBER), text.cast("double")))


def wire_field_status(entries: Column, decoded: Column, field: str) -> Column:
    """One of valid, null_value, absent, wrong_type; null when not a JSON object.

    ``entries`` is :func:`json_entries` and ``decoded`` :func:`decode_wire` of
    the same value.
    """
    return (F.when(entries.isNull(), F.lit(None).cast("string"))
            .when(~F.map_contains_key(entries, F.lit(field)), F.lit("absent"))
            .when(entries[field].isNull(), F.lit("null_value"))
            .when(decoded[field].isNotNull(), F.lit("valid"))
            .otherwise(F.lit("wrong_type")))


def coerce_wire(source: dict) -> dict:
    """Wire fields from record columns, with the producer's defaults.

    Age is truncated toward zero; null or NaN age and null flags become 0,
    null glucose 0.0 (NaN stays NaN), null BMI text ``'N/A'`` and null
    categories ``'unknown'``. ``source`` maps field name to a column; the
    result maps field name to the coerced column, in wire order.
    """
    age = source["age"]
    return {
        "age": F.when(is_missing(age), F.lit(0)).otherwise(F.coalesce(age.try_cast("int"), F.lit(0))),
        "hypertension": F.coalesce(source["hypertension"].cast("int"), F.lit(0)),
        "heart_disease": F.coalesce(source["heart_disease"].cast("int"), F.lit(0)),
        "avg_glucose_level": F.coalesce(source["avg_glucose_level"].cast("double"), F.lit(0.0)),
        "bmi": F.coalesce(source["bmi"].cast("string"), F.lit("N/A")),
        "smoking_status": F.coalesce(source["smoking_status"].cast("string"), F.lit("unknown")),
        "gender": F.coalesce(source["gender"].cast("string"), F.lit("unknown")),
    }


def encode_wire(fields: dict) -> Column:
    """UTF-8 JSON bytes of one object holding the wire fields.

    ``to_json`` writes NaN and infinite doubles as quoted strings, which a
    number field must not carry, so glucose is placed first and a quoted
    special value there is rewritten as a bare token.
    """
    order = ["avg_glucose_level"] + [n for n in WIRE_FIELDS if n != "avg_glucose_level"]
    text = F.regexp_replace(F.to_json(F.struct(*[fields[n].alias(n) for n in order])),
                            r'^\{"avg_glucose_level":"(NaN|-?Infinity)"',
                            r'{"avg_glucose_level":$1')
    return F.encode(text, "UTF-8")
