"""Decoding of Submit_SM / Deliver_SM bodies and their tag-length-value options.

The body after the 16-byte header is a run of NUL-terminated strings and
single-byte fields.  Viewing the payload as ISO-8859-1 text gives exactly one
character per byte, so `locate` finds each NUL and character positions equal
byte positions; the strings themselves are then cut from the binary payload and
decoded as lenient UTF-8.  Options are walked with a higher-order `aggregate`
that carries the current offset, so no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pdulens import schemas as S
from pdulens.functions.binary import latin1, utf16be_lenient, utf8_lenient



# The fixed part of a Submit_SM / Deliver_SM body over the ISO-8859-1 view of the
# payload: after the 16 header bytes, service_type NUL, 2 bytes, source_addr NUL,
# 2 bytes, destination_addr NUL, esm_class, protocol_id, priority,
# schedule_delivery_time NUL, validity_period NUL, registered_delivery,
# replace_if_present, data_coding, sm_default_msg_id, sm_length.  Every field
# is anchored, so matching is linear in the payload length.
BODY_PATTERN = (r"(?s)^.{16}([^\x00]*)\x00..([^\x00]*)\x00..([^\x00]*)\x00(.)..([^\x00]*)\x00"
                r"([^\x00]*)\x00..(.).(.)")
_G_PREFIX, _G_SERVICE, _G_SOURCE, _G_DEST, _G_ESM, _G_CODING, _G_LENGTH = 0, 1, 2, 3, 4, 7, 8


def _group(i: int) -> Column:
    return F.regexp_extract(F.col("_l1"), BODY_PATTERN, i)


def _text_of(group: Column) -> Column:
    """A latin-1 group back to its bytes, decoded as lenient UTF-8."""
    return utf8_lenient(F.encode(group, "ISO-8859-1"))


def _positions(df: DataFrame) -> DataFrame:
    """Adds `_l1` (one char per byte), the fixed-part length and sm_length, and `_ok`."""
    df = df.withColumn("_l1", latin1(F.col("payload")))
    df = df.withColumn("_prefix_len", F.length(_group(_G_PREFIX)))
    df = df.withColumn("_sm_length", F.ascii(_group(_G_LENGTH)))
    return df.withColumn(
        "_ok",
        (F.col("_prefix_len") > 0)
        & (F.col("_prefix_len") + F.col("_sm_length") <= F.length(F.col("payload"))),
    )


def with_bodies(pdus: DataFrame) -> DataFrame:
    """Decoded request PDUs (with `payload`) plus body columns; undecodable rows dropped.

    Adds service_type, source_addr, destination_addr, esm_class, data_coding,
    short_message, and the raw `_text` bytes and `_opt_pos` (1-based start of the
    options) used by the option decoders.
    """
    df = _positions(pdus.filter(F.col("message_type").isin(*S.REQUEST_TYPES)))
    df = df.filter(F.col("_ok"))
    return df.select(
        *[c for c in pdus.columns],
        _text_of(_group(_G_SERVICE)).alias("service_type"),
        _text_of(_group(_G_SOURCE)).alias("source_addr"),
        _text_of(_group(_G_DEST)).alias("destination_addr"),
        F.ascii(_group(_G_ESM)).alias("esm_class"),
        F.ascii(_group(_G_CODING)).alias("data_coding"),
        F.col("payload").substr(F.col("_prefix_len") + 1, F.col("_sm_length")).alias("_text"),
        (F.col("_prefix_len") + 1 + F.col("_sm_length")).alias("_opt_pos"),
    ).withColumn("short_message", utf8_lenient(F.col("_text")))


BODY_COLUMNS = [
    "capture_file", "packet_number", "event_time", "message_type", "sequence_number",
    "service_type", "source_addr", "destination_addr", "esm_class", "data_coding", "short_message",
]


def message_bodies(pdus_with_payload: DataFrame) -> DataFrame:
    return with_bodies(pdus_with_payload).select(*BODY_COLUMNS)


def submit_log(pdus_with_payload: DataFrame) -> DataFrame:
    """The raw message log: Submit_SM bodies with addresses and text."""
    return (
        with_bodies(pdus_with_payload.filter(F.col("message_type") == "Submit_SM"))
        .select("event_time", "sequence_number", "source_addr", "destination_addr", "short_message")
    )


def request_addresses(pdus_with_payload: DataFrame) -> DataFrame:
    """Decoded PDUs without payload, plus source_addr / destination_addr of requests
    (NULL when the body does not decode, and for responses)."""
    df = _positions(pdus_with_payload)
    ok = F.col("_ok") & F.col("message_type").isin(*S.REQUEST_TYPES)
    return df.select(
        *[c for c in pdus_with_payload.columns if c != "payload"],
        F.when(ok, _text_of(_group(_G_SOURCE))).alias("source_addr"),
        F.when(ok, _text_of(_group(_G_DEST))).alias("destination_addr"),
    )


# --- options -----------------------------------------------------------------

_TLV_STEP = """(acc, i) -> CASE
    WHEN acc.done OR acc.pos + 3 > length(payload) THEN
      named_struct('pos', acc.pos, 'done', true, 'items', acc.items)
    WHEN acc.pos + 3 + cast(conv(hex(substring(payload, acc.pos + 2, 2)), 16, 10) as int) > length(payload) THEN
      named_struct('pos', acc.pos, 'done', true, 'items', acc.items)
    ELSE named_struct(
      'pos', acc.pos + 4 + cast(conv(hex(substring(payload, acc.pos + 2, 2)), 16, 10) as int),
      'done', false,
      'items', array_append(acc.items, named_struct(
          'tag', upper(hex(substring(payload, acc.pos, 2))),
          'value', substring(payload, acc.pos + 4,
                             cast(conv(hex(substring(payload, acc.pos + 2, 2)), 16, 10) as int)))))
  END"""

# Options are walked with a carried offset.  A first pass of a few steps finishes
# almost every message; only messages with more options continue, with enough
# steps for any number of options the remaining bytes can hold.
_TLV_START = ("named_struct('pos', _opt_pos, 'done', false, "
              "'items', cast(array() as array<struct<tag:string, value:binary>>))")
_TLV_FIRST_STEPS = 8
_TLV_FIRST = f"aggregate(sequence(1, {_TLV_FIRST_STEPS}), {_TLV_START}, {_TLV_STEP})"
_TLV_REST = f"""
aggregate(
  CASE WHEN _tlv_first.done THEN array()
       ELSE sequence(1, greatest(1, (length(payload) - _tlv_first.pos + 1) div 4)) END,
  _tlv_first,
  {_TLV_STEP},
  acc -> acc.items)
"""


def with_tlv_items(df: DataFrame, name: str = "_items") -> DataFrame:
    """Adds `name`: (tag as 4 upper-case hex digits, raw value) pairs in wire order,
    stopping at the first option cut short.  Needs `payload` and `_opt_pos`."""
    return df.withColumn("_tlv_first", F.expr(_TLV_FIRST)).withColumn(name, F.expr(_TLV_REST)).drop(
        "_tlv_first")


def _tlv_name(tag: Column, names: dict) -> Column:
    expr = None
    for code, name in names.items():
        expr = F.when(tag == code, name) if expr is None else expr.when(tag == code, name)
    return expr.otherwise(F.concat(F.lit("unknown_0x"), tag))


def tlv_map(items: Column, names: dict | None = None) -> Column:
    """Name-to-value map: values over 4 bytes as lower-case hex, others as text; last duplicate wins."""
    names = names or S.TLV_NAMES
    named = F.transform(
        items,
        lambda e: F.struct(
            _tlv_name(e["tag"], names).alias("key"),
            F.when(F.length(e["value"]) > 4, F.lower(F.hex(e["value"])))
            .otherwise(utf8_lenient(e["value"])).alias("value"),
        ),
    )
    empty = F.array().cast("array<struct<key:string,value:string>>")
    deduped = F.aggregate(
        named, empty,
        lambda acc, e: F.array_append(F.filter(acc, lambda x: x["key"] != e["key"]), e),
    )
    return F.map_from_entries(deduped)


def message_options(pdus_with_payload: DataFrame, names: dict | None = None) -> DataFrame:
    b = with_tlv_items(with_bodies(pdus_with_payload))
    return b.select(
        "capture_file", "packet_number", "sequence_number",
        tlv_map(F.col("_items"), names).alias("tlv_parameters"),
    )


def _last_tag_value(items: Column, tag: str) -> Column:
    """Value of the last option with `tag` (NULL if absent)."""
    hits = F.filter(items, lambda e: e["tag"] == tag)
    return F.when(F.size(hits) > 0, F.element_at(hits, -1)["value"])


def multipart_reassembly(pdus_with_payload: DataFrame) -> DataFrame:
    """Whole texts of segmented Submit_SM messages; incomplete groups get NULL text.

    Segments carry a reference (tag 0x020C, 2 bytes), total (0x020E, 1 byte) and
    number (0x020F, 1 byte).  Groups are (connection, source_addr,
    destination_addr, reference) and are small (at most 255 segments), so the
    per-group byte concatenation runs on one bounded array per group.
    """
    b = with_tlv_items(with_bodies(pdus_with_payload.filter(F.col("message_type") == "Submit_SM")))
    ref_v = _last_tag_value(F.col("_items"), "020C")
    tot_v = _last_tag_value(F.col("_items"), "020E")
    seg_v = _last_tag_value(F.col("_items"), "020F")
    seg = b.select(
        "source_ip", "source_port", "dest_ip", "dest_port", "source_addr", "destination_addr",
        "event_time", "capture_file", "packet_number", "data_coding", "_text",
        F.conv(F.hex(ref_v.substr(1, 2)), 16, 10).cast("int").alias("ref_num"),
        F.conv(F.hex(tot_v.substr(1, 1)), 16, 10).cast("int").alias("_total"),
        F.conv(F.hex(seg_v.substr(1, 1)), 16, 10).cast("int").alias("_seg"),
    ).filter(F.col("ref_num").isNotNull() & F.col("_total").isNotNull() & F.col("_seg").isNotNull())

    keys = ["source_ip", "source_port", "dest_ip", "dest_port", "source_addr", "destination_addr", "ref_num"]
    # First row per segment number (by event_time, then capture position).
    per_seg = (
        seg.groupBy(*keys, "_seg")
        .agg(
            F.min_by(F.struct("_text", "data_coding"),
                     F.struct("event_time", "capture_file", "packet_number")).alias("_first"),
            F.min("event_time").alias("_t0"),
            F.max("event_time").alias("_t1"),
            F.min("_total").alias("_tmin"),
            F.max("_total").alias("_tmax"),
        )
    )
    g = per_seg.groupBy(*keys).agg(
        F.max("_tmax").alias("total_segments"),
        F.min("_tmin").alias("_tmin"),
        F.collect_list(F.struct("_seg", "_first", "_t0", "_t1", "_tmax")).alias("_segs"),
        F.min("_t0").alias("first_time"),
        F.max("_t1").alias("last_time"),
    )
    total = F.col("total_segments")
    in_range = F.filter("_segs", lambda x: (x["_seg"] >= 1) & (x["_seg"] <= total))
    g = g.withColumn("segments_seen", F.size(in_range).cast("int"))
    g = g.withColumn(
        "complete",
        (F.col("_tmin") == total) & (F.col("segments_seen") == total) & (total >= 1),
    )
    ordered = F.array_sort(in_range, lambda a, b: (a["_seg"] - b["_seg"]).cast("int"))
    raw = F.aggregate(ordered, F.lit(b"").cast("binary"), lambda acc, x: F.concat(acc, x["_first"]["_text"]))
    coding = F.element_at(ordered, 1)["_first"]["data_coding"]
    text = (
        F.when(coding == 8, utf16be_lenient(raw))
        .when(coding == 3, F.decode(raw, "ISO-8859-1"))
        .otherwise(utf8_lenient(raw))
    )
    return g.select(
        *keys, total.cast("int").alias("total_segments"), "segments_seen", "first_time", "last_time",
        "complete", F.when(F.col("complete"), text).alias("text"),
    )


SEGMENT_TAGS = ("020C", "020E", "020F")
UDH_INDICATOR = 0x40


def message_text_stats(pdus_with_payload: DataFrame) -> DataFrame:
    """Per UTC day and source address of submitted messages: count, segmented count, text sizes.

    A message counts as segmented when it carries a segment option (tags 0x020C,
    0x020E or 0x020F) or sets the user-data-header bit (0x40) of esm_class.
    """
    b = with_tlv_items(with_bodies(pdus_with_payload.filter(F.col("message_type") == "Submit_SM")))
    segmented = F.exists("_items", lambda e: e["tag"].isin(*SEGMENT_TAGS)) | (
        (F.col("esm_class").bitwiseAND(UDH_INDICATOR)) != 0)
    return (
        b.select(F.to_date("event_time").alias("day"), "source_addr", segmented.alias("_seg"),
                 F.length("_text").alias("_len"))
        .groupBy("day", "source_addr")
        .agg(F.count(F.lit(1)).alias("message_count"),
             F.count(F.when(F.col("_seg"), 1)).alias("segmented_count"),
             F.avg("_len").alias("avg_text_bytes"),
             F.max("_len").cast("int").alias("max_text_bytes"))
    )
