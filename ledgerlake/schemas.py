"""Stored tables of the warehouse: names, layers, keys and column types.

Layers follow the warehouse convention: ``ds`` holds loaded detail feeds,
``rd`` mart sources, ``dm`` marts and ``logs`` the run log. A stored table is
addressed as ``layer.table``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(23, 8)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


@dataclass(frozen=True)
class TableSpec:
    """A stored table. With ``buckets``, its files are dealt out by a hash of the key, and an upsert rewrites only
    the buckets it touches; choose so many that a bucket holds about a gigabyte."""

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    max_lengths: dict[str, int] = field(default_factory=dict)
    not_null: tuple[str, ...] = ()
    buckets: int = 0

    @property
    def bucket_column(self) -> str:
        return f"bucket_of_{self.buckets}"

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def process_name(self) -> str:
        return self.name.upper()


FT_BALANCE_F = TableSpec(
    "ds.ft_balance_f",
    _schema(("on_date", DateType()), ("account_rk", LongType()), ("currency_rk", LongType()), ("balance_out", DoubleType())),
    key=("on_date", "account_rk"),
    not_null=("on_date", "account_rk"),
    buckets=32,
)
FT_POSTING_F = TableSpec(
    "ds.ft_posting_f",
    _schema(
        ("oper_date", DateType()),
        ("credit_account_rk", LongType()),
        ("debet_account_rk", LongType()),
        ("credit_amount", DoubleType()),
        ("debet_amount", DoubleType()),
    ),
    not_null=("oper_date", "credit_account_rk", "debet_account_rk"),
)
MD_ACCOUNT_D = TableSpec(
    "ds.md_account_d",
    _schema(
        ("data_actual_date", DateType()),
        ("account_rk", LongType()),
        ("data_actual_end_date", DateType()),
        ("account_number", StringType()),
        ("char_type", StringType()),
        ("currency_rk", LongType()),
        ("currency_code", StringType()),
    ),
    key=("data_actual_date", "account_rk"),
    max_lengths={"account_number": 20, "char_type": 1, "currency_code": 3},
    not_null=(
        "data_actual_date",
        "data_actual_end_date",
        "account_rk",
        "account_number",
        "char_type",
        "currency_rk",
        "currency_code",
    ),
    buckets=32,
)
MD_CURRENCY_D = TableSpec(
    "ds.md_currency_d",
    _schema(
        ("currency_rk", LongType()),
        ("data_actual_date", DateType()),
        ("data_actual_end_date", DateType()),
        ("currency_code", StringType()),
        ("code_iso_char", StringType()),
    ),
    key=("currency_rk", "data_actual_date"),
    max_lengths={"currency_code": 3, "code_iso_char": 3},
)
MD_EXCHANGE_RATE_D = TableSpec(
    "ds.md_exchange_rate_d",
    _schema(
        ("data_actual_date", DateType()),
        ("currency_rk", LongType()),
        ("data_actual_end_date", DateType()),
        ("reduced_cource", DoubleType()),
        ("code_iso_num", StringType()),
    ),
    key=("data_actual_date", "currency_rk"),
    max_lengths={"code_iso_num": 3},
    not_null=("data_actual_date", "currency_rk"),
)
MD_LEDGER_ACCOUNT_S = TableSpec(
    "ds.md_ledger_account_s",
    _schema(
        ("ledger_account", IntegerType()),
        ("start_date", DateType()),
        ("chapter", StringType()),
        ("chapter_name", StringType()),
        ("section_number", IntegerType()),
        ("section_name", StringType()),
        ("subsection_name", StringType()),
        ("ledger1_account", IntegerType()),
        ("ledger1_account_name", StringType()),
        ("ledger_account_name", StringType()),
        ("characteristic", StringType()),
        ("end_date", DateType()),
    ),
    key=("ledger_account", "start_date"),
    max_lengths={
        "chapter": 1,
        "chapter_name": 16,
        "section_name": 22,
        "subsection_name": 21,
        "ledger1_account_name": 47,
        "ledger_account_name": 153,
        "characteristic": 1,
    },
    not_null=("ledger_account", "start_date"),
)
DEAL_INFO = TableSpec(
    "rd.deal_info",
    _schema(
        ("deal_rk", LongType()),
        ("effective_from_date", DateType()),
        ("deal_num", StringType()),
        ("deal_name", StringType()),
        ("deal_sum", DoubleType()),
        ("client_rk", LongType()),
        ("agreement_rk", LongType()),
        ("deal_start_date", DateType()),
        ("department_rk", LongType()),
        ("product_rk", LongType()),
        ("deal_type_cd", StringType()),
        ("effective_to_date", DateType()),
    ),
    key=("deal_rk", "effective_from_date"),
    buckets=32,
)
PRODUCT = TableSpec(
    "rd.product",
    _schema(
        ("product_rk", LongType()),
        ("effective_from_date", DateType()),
        ("product_name", StringType()),
        ("effective_to_date", DateType()),
    ),
    key=("product_rk", "effective_from_date"),
)

ACCOUNT_TURNOVER = TableSpec(
    "dm.dm_account_turnover_f",
    _schema(
        ("account_rk", LongType()),
        ("credit_amount", MONEY),
        ("credit_amount_rub", MONEY),
        ("debet_amount", MONEY),
        ("debet_amount_rub", MONEY),
        ("on_date", DateType()),
    ),
    partition_by=("on_date",),
)
ACCOUNT_BALANCE = TableSpec(
    "dm.dm_account_balance_f",
    _schema(("account_rk", LongType()), ("balance_out", MONEY), ("balance_out_rub", MONEY), ("on_date", DateType())),
    partition_by=("on_date",),
)

F101_MEASURES = ("balance_in", "turn_deb", "turn_cre", "balance_out")
F101_SPLITS = ("rub", "val", "total")
F101_COLUMNS = ["from_date", "to_date", "chapter", "ledger_account", "characteristic"] + [
    f"{m}_{s}" for m in F101_MEASURES for s in F101_SPLITS
]
F101_SCHEMA = StructType(
    [
        StructField("from_date", DateType()),
        StructField("to_date", DateType()),
        StructField("chapter", StringType()),
        StructField("ledger_account", StringType()),
        StructField("characteristic", StringType()),
    ]
    + [StructField(c, MONEY) for c in F101_COLUMNS[5:]]
)
F101 = TableSpec("dm.dm_f101_round_f", F101_SCHEMA, partition_by=("from_date",))
F101_V2 = TableSpec("dm.dm_f101_round_f_v2", F101_SCHEMA)

LOAN_HOLIDAY_INFO_COLUMNS = [
    "deal_rk",
    "effective_from_date",
    "effective_to_date",
    "agreement_rk",
    "client_rk",
    "department_rk",
    "product_rk",
    "product_name",
    "deal_type_cd",
    "deal_start_date",
    "deal_name",
    "deal_number",
    "deal_sum",
    "loan_holiday_type_cd",
    "loan_holiday_start_date",
    "loan_holiday_finish_date",
    "loan_holiday_fact_finish_date",
    "loan_holiday_finish_flg",
    "loan_holiday_last_possible_date",
]
LOAN_HOLIDAY_INFO = TableSpec(
    "dm.loan_holiday_info",
    _schema(
        ("deal_rk", LongType()),
        ("effective_from_date", DateType()),
        ("effective_to_date", DateType()),
        ("agreement_rk", LongType()),
        ("client_rk", LongType()),
        ("department_rk", LongType()),
        ("product_rk", LongType()),
        ("product_name", StringType()),
        ("deal_type_cd", StringType()),
        ("deal_start_date", DateType()),
        ("deal_name", StringType()),
        ("deal_number", StringType()),
        ("deal_sum", DoubleType()),
        ("loan_holiday_type_cd", StringType()),
        ("loan_holiday_start_date", DateType()),
        ("loan_holiday_finish_date", DateType()),
        ("loan_holiday_fact_finish_date", DateType()),
        ("loan_holiday_finish_flg", BooleanType()),
        ("loan_holiday_last_possible_date", DateType()),
    ),
)
ACCOUNT_BALANCE_TURNOVER = TableSpec(
    "dm.account_balance_turnover",
    _schema(
        ("account_rk", LongType()),
        ("currency_name", StringType()),
        ("department_rk", LongType()),
        ("effective_date", DateType()),
        ("account_in_sum", DoubleType()),
        ("account_out_sum", DoubleType()),
    ),
)
RD_ACCOUNT_BALANCE = TableSpec(
    "rd.account_balance",
    _schema(
        ("account_rk", LongType()),
        ("effective_date", DateType()),
        ("account_in_sum", DoubleType()),
        ("account_out_sum", DoubleType()),
    ),
    partition_by=("effective_date",),
)
CLIENT = TableSpec(
    "dm.client",
    _schema(
        ("client_rk", LongType()),
        ("effective_from_date", DateType()),
        ("effective_to_date", DateType()),
        ("client_name", StringType()),
        ("client_type_cd", StringType()),
    ),
)

ETL_LOG = TableSpec(
    "logs.etl_log",
    _schema(
        ("log_id", StringType()),
        ("seq", IntegerType()),
        ("process_name", StringType()),
        ("event_time", TimestampNTZType()),
        ("status", StringType()),
        ("rows_loaded", LongType()),
        ("error_message", StringType()),
    ),
)
