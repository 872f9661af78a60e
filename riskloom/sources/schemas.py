"""Fixed input schemas of the subscriber logs.

Logs arrive as tab-separated text with no header and no quoting, or as
Parquet with the same column names.  Fixed schemas keep the readers from
sniffing types and let Catalyst prune columns at the scan.
"""

from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType)

VOICE_SCHEMA = StructType([
    StructField("id", StringType()),
    StructField("opp_num", StringType()),
    StructField("opp_head", StringType()),
    StructField("opp_len", IntegerType()),
    StructField("start_time", StringType()),
    StructField("end_time", StringType()),
    StructField("call_type", IntegerType()),
    StructField("in_out", IntegerType()),
])

SMS_SCHEMA = StructType([
    StructField("id", StringType()),
    StructField("opp_num", StringType()),
    StructField("opp_head", StringType()),
    StructField("opp_len", IntegerType()),
    StructField("start_time", StringType()),
    StructField("in_out", IntegerType()),
])

USAGE_SCHEMA = StructType([
    StructField("id", StringType()),
    StructField("wa_name", StringType()),
    StructField("visit_cnt", LongType()),
    StructField("visit_dura", LongType()),
    StructField("up_flow", LongType()),
    StructField("down_flow", LongType()),
    StructField("wa_type", IntegerType()),
    StructField("date", IntegerType()),
])

ROSTER_SCHEMA = StructType([
    StructField("id", StringType()),
    StructField("label", IntegerType()),
])

# The training matrix: id, f001..f071, and the label spelled as in the files.
MATRIX_FEATURES = [f"f{i:03d}" for i in range(1, 72)]
MATRIX_LABEL = "lable"
MATRIX_SCHEMA = StructType(
    [StructField("id", StringType())]
    + [StructField(name, DoubleType()) for name in MATRIX_FEATURES]
    + [StructField(MATRIX_LABEL, DoubleType())]
)

SCHEMAS = {
    "voice": VOICE_SCHEMA,
    "sms": SMS_SCHEMA,
    "wa": USAGE_SCHEMA,
    "subscribers": ROSTER_SCHEMA,
    "risk_matrix": MATRIX_SCHEMA,
}
