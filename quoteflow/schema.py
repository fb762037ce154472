"""Field names and column layouts of the quote data.

Raw field names are the wire format of the feed, the history files and the
topic, so they stay exactly as the feed spells them (Vietnamese):
Ngay trading date (day first), GiaDieuChinh adjusted price, GiaDongCua close,
ThayDoi change as ``amount(percent %)``, KhoiLuongKhopLenh matched volume,
GiaTriKhopLenh matched value, KLThoaThuan negotiated volume, GtThoaThuan
negotiated value, GiaMoCua open, GiaCaoNhat high, GiaThapNhat low.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven raw quote fields, in the feed's order.
RAW_FIELDS = [
    "Ngay",
    "GiaDieuChinh",
    "GiaDongCua",
    "ThayDoi",
    "KhoiLuongKhopLenh",
    "GiaTriKhopLenh",
    "KLThoaThuan",
    "GtThoaThuan",
    "GiaMoCua",
    "GiaCaoNhat",
    "GiaThapNhat",
]

# A message payload carries the raw fields plus the symbol.
MESSAGE_FIELDS = RAW_FIELDS + ["code"]

RAW_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in RAW_FIELDS])
MESSAGE_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in MESSAGE_FIELDS])

# Wide table: lower-case names, lenient typing, the change kept as an unsigned magnitude.
WIDE_DOUBLE_SOURCES = {
    "giadieuchinh": "GiaDieuChinh",
    "giadongcua": "GiaDongCua",
    "giatrikhoplenh": "GiaTriKhopLenh",
    "gtthoathuan": "GtThoaThuan",
    "giamocua": "GiaMoCua",
    "giacaonhat": "GiaCaoNhat",
    "giathapnhat": "GiaThapNhat",
}
WIDE_LONG_SOURCES = {
    "khoiluongkhoplenh": "KhoiLuongKhopLenh",
    "klthoathuan": "KLThoaThuan",
}
WIDE_VALUE_COLUMNS = [
    "giadieuchinh",
    "giadongcua",
    "thaydoi",
    "khoiluongkhoplenh",
    "giatrikhoplenh",
    "klthoathuan",
    "gtthoathuan",
    "giamocua",
    "giacaonhat",
    "giathapnhat",
]
WIDE_KEY = ["code", "ngay"]
WIDE_COLUMNS = WIDE_KEY + WIDE_VALUE_COLUMNS

WIDE_SCHEMA = T.StructType(
    [T.StructField("code", T.StringType()), T.StructField("ngay", T.DateType())]
    + [
        T.StructField(c, T.LongType() if c in WIDE_LONG_SOURCES else T.DoubleType())
        for c in WIDE_VALUE_COLUMNS
    ]
)

# Relational table: snake-case names, strict typing, volumes as doubles and the
# change split into a signed amount and a signed percent.
RELATIONAL_NUMBER_SOURCES = {
    "gia_dieu_chinh": "GiaDieuChinh",
    "gia_dong_cua": "GiaDongCua",
    "khoi_luong_khop_lenh": "KhoiLuongKhopLenh",
    "gia_tri_khop_lenh": "GiaTriKhopLenh",
    "kl_thoa_thuan": "KLThoaThuan",
    "gt_thoa_thuan": "GtThoaThuan",
    "gia_mo_cua": "GiaMoCua",
    "gia_cao_nhat": "GiaCaoNhat",
    "gia_thap_nhat": "GiaThapNhat",
}
RELATIONAL_COLUMNS = [
    "ngay",
    "code",
    "gia_dieu_chinh",
    "gia_dong_cua",
    "thay_doi_gia",
    "khoi_luong_khop_lenh",
    "gia_tri_khop_lenh",
    "kl_thoa_thuan",
    "gt_thoa_thuan",
    "gia_mo_cua",
    "gia_cao_nhat",
    "gia_thap_nhat",
    "thay_doi_phan_tram",
]
RELATIONAL_VALUE_COLUMNS = [c for c in RELATIONAL_COLUMNS if c not in ("ngay", "code")]

# Position of a message in the topic.
MESSAGE_ID = ["partition", "offset"]

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# Page limit used when a symbol names none.
DEFAULT_PAGE_LIMIT = 60
# Attempts made per page before the refresh gives up on it.
MAX_ATTEMPTS = 5
