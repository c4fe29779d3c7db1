"""The column parsers agree with plain-Python versions on random strings
built from the characters that matter (digits, separators, spaces, signs,
letters)."""

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from shoplens.functions import kv
from shoplens.functions.adlines import ad_line_fields
from shoplens.functions.lists import parse_id_list
from shoplens.functions.times import parse_action_time

BIGINT_MAX = 2**63 - 1
INT_MAX = 2**31 - 1


def python_id_list(text):
    if text is None:
        return None
    if text.startswith(","):
        text = text[1:]
    if text.endswith(","):
        text = text[:-1]
    out = []
    for item in text.split(","):
        item = item.strip(" ")
        if re.fullmatch(r"-?[0-9]+", item) and -(2**63) <= int(item) <= BIGINT_MAX:
            out.append(int(item))
    return out


def python_action_time(text):
    if text is None:
        return None
    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})", text)
    if not m:
        return None
    try:
        return dt.datetime(*[int(g) for g in m.groups()])
    except ValueError:
        return None


def python_ad_line(text):
    if text is None:
        return None
    body = text.strip(" ")
    if not re.fullmatch(r"[0-9]+ [0-9]+ [0-9]+ [0-9]+ [0-9]+", body):
        return None
    millis, province, city, user, ad = (int(p) for p in body.split(" "))
    if millis > 9223372036854775 or province > INT_MAX or city > INT_MAX or user > BIGINT_MAX or ad > BIGINT_MAX:
        return None
    return (millis, province, city, user, ad)


def python_first_value(record, key):
    if record is None:
        return None
    for piece in record.split("|"):
        k, sep, v = piece.partition("=")
        if sep and k == key and v != "":
            return v
    return None


def python_set_field(record, key, value):
    if record is None:
        return None
    pieces = re.sub(r"\|+$", "", record).split("|")
    for i, piece in enumerate(pieces):
        if piece.partition("=")[0] == key:
            pieces[i] = f"{key}={value}"
            break
    return "|".join(pieces)


def random_text(rng, alphabet, max_len):
    if rng.random() < 0.05:
        return None
    return "".join(rng.choice(alphabet) for _ in range(rng.randint(0, max_len)))


def test_id_lists_match_python(spark):
    rng = random.Random(1)
    texts = [random_text(rng, "0123456789, -x", 14) for _ in range(3000)]
    texts += ["9" * 19, "9223372036854775807", "9223372036854775808", "-9223372036854775808"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.a for r in df.select(parse_id_list(F.col("t")).alias("a")).collect()]
    assert got == [python_id_list(t) for t in texts]


def test_action_times_match_python(spark):
    rng = random.Random(2)
    texts = []
    for _ in range(3000):
        y = rng.choice(["2024", "2023", "24", "20245"])
        mo = rng.choice(["01", "02", "12", "13", "1", "00"])
        d = rng.choice(["01", "28", "29", "30", "31", "1", "00"])
        h = rng.choice(["0", "7", "07", "23", "24", "25", "123"])
        mi = rng.choice(["0", "3", "59", "60"])
        s = rng.choice(["9", "09", "59", "60"])
        sep = rng.choice([" ", " ", " ", "T", "  "])
        texts.append(f"{y}-{mo}-{d}{sep}{h}:{mi}:{s}" + rng.choice(["", "", " ", ".5"]))
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.a for r in df.select(parse_action_time(F.col("t")).alias("a")).collect()]
    assert got == [python_action_time(t) for t in texts]


def test_ad_lines_match_python(spark):
    rng = random.Random(3)
    texts = [random_text(rng, "0123456789 -a,", 30) for _ in range(3000)]
    texts += [" 1704067343395 32 3206 1106 8 ", "1 2147483648 1 1 1", "9223372036854775 1 1 1 1", "9223372036854776 1 1 1 1"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    fields = ad_line_fields(F.col("t"))
    # Python datetimes cannot hold the largest valid instants, so compare the numbers.
    numbers = F.when(
        fields.isNotNull(),
        F.array(fields["event_millis"], fields["province"].cast("bigint"), fields["city"].cast("bigint"),
                fields["user_id"], fields["ad_id"]),
    )
    rows = df.select(numbers.alias("f")).collect()
    got = [None if r.f is None else tuple(r.f) for r in rows]
    assert got == [python_ad_line(t) for t in texts]


def test_records_match_python(spark):
    rng = random.Random(4)
    texts = [random_text(rng, "ab=|", 12) for _ in range(3000)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    pairs = kv.key_value_pairs(F.col("t"))
    rows = df.select(
        kv.first_value(pairs, "a").alias("a"),
        kv.first_value(pairs, "ab").alias("ab"),
        kv.set_field(F.col("t"), "b", "z").alias("set"),
    ).collect()
    assert [r.a for r in rows] == [python_first_value(t, "a") for t in texts]
    assert [r.ab for r in rows] == [python_first_value(t, "ab") for t in texts]
    assert [r.set for r in rows] == [python_set_field(t, "b", "z") for t in texts]
