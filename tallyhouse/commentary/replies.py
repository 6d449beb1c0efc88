"""Strict parsing of raw writer replies, with no repair, unwrapping or type coercion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from tallyhouse.functions.text import first_matching_label
from tallyhouse.sources import schemas

NO_REPLY = "no_reply"
NOT_JSON = "not_json"
WRONG_SHAPE = "wrong_shape"


def parse_replies(replies: DataFrame, text_col: str = "reply_text") -> DataFrame:
    """Replace ``text_col`` with the parsed commentary fields and an ``unreadable`` error code.

    * ``no_reply``: the call failed.
    * ``not_json``: not exactly one standard JSON value, or it has duplicate keys.
    * ``wrong_shape``: not an object, or it has an unknown field or a value of the wrong type.

    All fields are null if parsing fails. Missing and null fields are left to the field rules.
    """
    # The parser ignores anything after the first value. Wrap the reply in an array ending with
    # a sentinel that the reply cannot predict, so that trailing content is detected.
    sentinel = F.md5(text_col)
    wrapped_json = F.try_parse_json(
        F.concat(F.lit("["), F.col(text_col), F.lit(',"'), sentinel, F.lit('"]'))
    )
    reply_schema = F.schema_of_variant(F.try_variant_get("_json", "$[0]", "variant"))
    parse_error = first_matching_label(
        {
            NO_REPLY: F.col(text_col).isNull(),
            NOT_JSON: ~F.try_variant_get("_json", "$[1]", "string").eqNullSafe(
                sentinel
            ),
            WRONG_SHAPE: ~reply_schema.rlike(
                rf"\A{_build_schema_pattern(schemas.COMMENTARY)}\z"
            ),
        }
    )
    content = F.try_variant_get("_json", "$[0]", schemas.COMMENTARY.simpleString())
    # explode() stops the optimizer from inlining the parse into every downstream expression.
    return (
        replies.withColumn("_json", F.explode(F.array(wrapped_json)))
        .withColumn("unreadable", parse_error)
        .withColumn(
            "_content", F.explode(F.array(F.when(F.isnull("unreadable"), content)))
        )
        .select("*", "_content.*")
        .drop(text_col, "_json", "_content")
    )


def _build_schema_pattern(data_type: DataType) -> str:
    """Build a regex for this type's ``schema_of_variant``, allowing null or missing values."""
    if isinstance(data_type, ArrayType):
        return f"ARRAY<(?:VOID|{_build_schema_pattern(data_type.elementType)})>"
    if isinstance(data_type, StructType):
        field_patterns = (
            f"(?:{name}: (?:VOID|{_build_schema_pattern(data_type[name].dataType)})(?:, )?)?"
            for name in sorted(data_type.names)
        )
        return f"OBJECT<{''.join(field_patterns)}>"
    return data_type.simpleString().upper()
