"""Ad exchange logs: comma-separated request, impression and click events.

A line has about 85 unquoted fields. It is split on ``,`` after trailing empty
fields are dropped and must keep at least 79 fields. Numbers are text: an
empty number is 0, anything else that is not a number makes the line
malformed. A malformed, short or empty line becomes one all-default event
(empty strings, zeros), which later reports under province and city ``''``;
``on_malformed="drop"`` drops it instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.columns import DECIMAL_PATTERN, INT_PATTERN, keep_parsed, rstrip, strip_ws

MIN_FIELDS = 79
NO_DATE = "unkown"  # the request day and hour of an event without a request time

# The 88 columns of an ad event in output order, with their type and the
# zero-based input field they come from. ``decuuidunknow`` has no input field;
# ``reqdate`` and ``reqhour`` are derived from ``requestdate``.
AD_COLUMNS = [
    ("sessionid", "string", 0),
    ("advertisersid", "int", 1),
    ("adorderid", "int", 2),
    ("adcreativeid", "int", 3),
    ("adplatformproviderid", "int", 4),
    ("sdkversionnumber", "string", 5),
    ("adplatformkey", "string", 6),
    ("putinmodeltype", "int", 7),
    ("requestmode", "int", 8),
    ("adprice", "double", 9),
    ("adppprice", "double", 10),
    ("requestdate", "string", 11),
    ("ip", "string", 12),
    ("appid", "string", 13),
    ("appname", "string", 14),
    ("uuid", "string", 15),
    ("device", "string", 16),
    ("client", "int", 17),
    ("osversion", "string", 18),
    ("density", "string", 19),
    ("pw", "int", 20),
    ("ph", "int", 21),
    ("longitude", "string", 22),
    ("lat", "string", 23),
    ("provincename", "string", 24),
    ("cityname", "string", 25),
    ("ispid", "int", 26),
    ("ispname", "string", 27),
    ("networkmannerid", "int", 28),
    ("networkmannername", "string", 29),
    ("iseffective", "int", 30),
    ("isbilling", "int", 31),
    ("adspacetype", "int", 32),
    ("adspacetypename", "string", 33),
    ("devicetype", "int", 34),
    ("processnode", "int", 35),
    ("apptype", "int", 36),
    ("district", "string", 37),
    ("paymode", "int", 38),
    ("isbid", "int", 39),
    ("bidprice", "double", 40),
    ("winprice", "double", 41),
    ("iswin", "int", 42),
    ("cur", "string", 43),
    ("rate", "double", 44),
    ("cnywinprice", "double", 45),
    ("imei", "string", 46),
    ("mac", "string", 47),
    ("idfa", "string", 48),
    ("openudid", "string", 49),
    ("androidid", "string", 50),
    ("rtbprovince", "string", 51),
    ("rtbcity", "string", 52),
    ("rtbdistrict", "string", 53),
    ("rtbstreet", "string", 54),
    ("storeurl", "string", 55),
    ("realip", "string", 56),
    ("isqualityapp", "int", 57),
    ("bidfloor", "double", 58),
    ("aw", "int", 59),
    ("ah", "int", 60),
    ("imeimd5", "string", 61),
    ("macmd5", "string", 62),
    ("idfamd5", "string", 63),
    ("openudidmd5", "string", 64),
    ("androididmd5", "string", 65),
    ("imeisha1", "string", 66),
    ("macsha1", "string", 67),
    ("idfasha1", "string", 68),
    ("openudidsha1", "string", 69),
    ("androididsha1", "string", 70),
    ("uuidunknow", "string", 71),
    ("decuuidunknow", "string", None),
    ("userid", "string", 72),
    ("reqdate", "string", None),
    ("reqhour", "string", None),
    ("iptype", "int", 73),
    ("initbidprice", "double", 74),
    ("adpayment", "double", 75),
    ("agentrate", "double", 76),
    ("lomarkrate", "double", 77),
    ("adxrate", "double", 78),
    ("title", "string", 79),
    ("keywords", "string", 80),
    ("tagid", "string", 81),
    ("callbackdate", "string", 82),
    ("channelid", "string", 83),
    ("mediatype", "int", 84),
]

AD_COLUMN_NAMES = [name for name, _, _ in AD_COLUMNS]

# Fields after 78 are optional: when a line stops earlier they take these values.
OPTIONAL_DEFAULTS = {"title": "", "keywords": "", "tagid": "", "callbackdate": "", "channelid": "", "mediatype": 1}

_ZERO = {"string": "", "int": 0, "double": 0.0}


def _number(raw: Column, kind: str) -> tuple[Column, Column]:
    """(value, ok) of a numeric text field; empty text is 0."""
    pattern = INT_PATTERN if kind == "int" else DECIMAL_PATTERN
    value = F.when(raw == "", F.lit(_ZERO[kind])).otherwise(F.when(raw.rlike(pattern), raw.try_cast(kind)))
    return value.cast(kind), value.isNotNull()


def parse_ad_log(lines: DataFrame, line_col: str = "line", on_malformed: str = "default") -> DataFrame:
    """Turn ad log lines into the 88 typed ad event columns.

    ``on_malformed`` is ``"default"`` (a bad line becomes the all-default
    event) or ``"drop"``.
    """
    if on_malformed not in ("default", "drop"):
        raise ValueError("on_malformed must be 'default' or 'drop'")
    fields = F.split(rstrip(F.coalesce(F.col(line_col), F.lit("")), ","), ",", -1)
    f = F.col("_f")
    n = F.size(f)

    values: dict[str, Column] = {}
    oks: list[Column] = [n >= MIN_FIELDS]
    for name, kind, idx in AD_COLUMNS:
        if idx is None:
            continue
        raw = F.coalesce(F.get(f, idx), F.lit(""))
        present = n > idx
        if kind == "string":
            value = F.when(present, raw).otherwise(F.lit(OPTIONAL_DEFAULTS.get(name, "")))
        else:
            value, ok = _number(raw, kind)
            if name in OPTIONAL_DEFAULTS:
                value = F.when(present, value).otherwise(F.lit(OPTIONAL_DEFAULTS[name]))
                ok = ~present | ok
            oks.append(ok)
        values[name] = value

    when_text = values["requestdate"]
    space = F.instr(when_text, " ")
    empty_time = when_text == ""
    values["reqdate"] = F.when(empty_time, F.lit(NO_DATE)).otherwise(F.substring(when_text, F.lit(1), space - 1))
    values["reqhour"] = F.when(empty_time, F.lit(NO_DATE)).otherwise(F.substring(when_text, space + 1, F.lit(2)))
    oks.append(empty_time | ((space > 0) & (F.length(when_text) >= space + 2)))
    values["decuuidunknow"] = F.lit("")

    ok = oks[0]
    for c in oks[1:]:
        ok = ok & c
    split = lines.select(fields.alias("_f"))
    typed = split.select(*[values[c].alias(c) for c in AD_COLUMN_NAMES], ok.alias("_ok"))
    if on_malformed == "drop":
        return keep_parsed(typed, F.col("_ok"), [F.col(c) for c in AD_COLUMN_NAMES])
    defaults = {name: F.lit(_ZERO[kind]) for name, kind, _ in AD_COLUMNS}
    return typed.select(
        *[F.when(F.col("_ok"), F.col(c)).otherwise(defaults[c]).cast(k).alias(c) for c, k, _ in AD_COLUMNS]
    )


def parse_tag_dictionary(
    lines: DataFrame, line_col: str = "line", family_col: str = "family", order_col: str | None = None
) -> DataFrame:
    """Code books from ``id=label code`` lines: one row per family and id.

    Blank lines, comments (``#`` or ``!``) and lines without ``=`` or without
    both a label and a code are skipped. When an id repeats within a family
    the later line wins; ``order_col`` gives the line order (for a Parquet
    table, its file path and row index).
    """
    line = F.col(line_col)
    body = strip_ws(line)
    rest = strip_ws(F.regexp_extract(line, r"(?s)^[^=]*=(.*)\z", 1))
    code = F.regexp_extract(rest, r"([^ \t]+)\z", 1)
    label = strip_ws(F.regexp_replace(rest, r"[^ \t]+\z", ""))
    kept = lines.where((F.length(body) > 0) & ~body.startswith("#") & ~body.startswith("!") & line.contains("="))
    parsed = kept.select(
        F.col(family_col).alias("family"),
        strip_ws(F.substring_index(line, "=", 1)).alias("id"),
        label.alias("label"),
        code.alias("code"),
        (F.col(order_col) if order_col else F.monotonically_increasing_id()).alias("_order"),
    ).where(F.length("label") > 0)
    latest = parsed.groupBy("family", "id").agg(F.max_by(F.struct("label", "code"), F.col("_order")).alias("_v"))
    return latest.select("family", "id", F.col("_v.label").alias("label"), F.col("_v.code").alias("code"))
