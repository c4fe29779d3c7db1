"""Ad-click message text: ``epoch_millis province city user_id ad_id``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Five runs of ASCII digits separated by single spaces.
AD_LINE_SHAPE = r"^[0-9]+ [0-9]+ [0-9]+ [0-9]+ [0-9]+\z"

# Largest epoch-millisecond value a microsecond timestamp can hold.
MAX_EPOCH_MILLIS = 9223372036854775


def ad_line_fields(value: Column) -> Column:
    """A struct of the typed fields, or NULL when the text is malformed.

    Leading and trailing spaces are ignored. Each field must fit its type.
    """
    text = F.trim(value)
    parts = F.split(text, " ")
    millis = F.get(parts, 0).try_cast("bigint")
    province = F.get(parts, 1).try_cast("int")
    city = F.get(parts, 2).try_cast("int")
    user_id = F.get(parts, 3).try_cast("bigint")
    ad_id = F.get(parts, 4).try_cast("bigint")
    fits = (
        millis.isNotNull()
        & (millis <= MAX_EPOCH_MILLIS)
        & province.isNotNull()
        & city.isNotNull()
        & user_id.isNotNull()
        & ad_id.isNotNull()
    )
    return F.when(
        text.rlike(AD_LINE_SHAPE) & fits,
        F.struct(
            millis.alias("event_millis"),
            F.timestamp_millis(millis).alias("event_time"),
            province.alias("province"),
            city.alias("city"),
            user_id.alias("user_id"),
            ad_id.alias("ad_id"),
        ),
    )


def malformed_reason(value: Column) -> Column:
    """A short description of why a message cannot be parsed (NULL if it can)."""
    text = F.trim(value)
    fields = F.size(F.split(text, " "))
    return (
        F.when(value.isNull(), F.lit("null value"))
        .when(text == "", F.lit("blank value"))
        .when(text.contains("  "), F.lit("double space"))
        .when(fields != 5, F.concat(F.lit("expected 5 fields, found "), fields.cast("string")))
        .when(~text.rlike(AD_LINE_SHAPE), F.lit("field is not a plain number"))
        .when(ad_line_fields(value).isNull(), F.lit("number out of range"))
    )


def encode_ad_line(millis: Column, province: Column, city: Column, user_id: Column, ad_id: Column) -> Column:
    """The message text of a click, plain decimal with single spaces."""
    return F.concat_ws(
        " ",
        millis.cast("string"),
        province.cast("string"),
        city.cast("string"),
        user_id.cast("string"),
        ad_id.cast("string"),
    )
