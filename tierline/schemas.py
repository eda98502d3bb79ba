"""Schemas of the input and output tables, and schema validation for inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
STRING = StringType()
DATE = DateType()
TIME = TimestampNTZType()


def schema_of(*schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``schemas``, followed by ``columns`` as nullable fields."""
    base_fields = [field for schema in schemas for field in schema]
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


# These four columns form the composite member key. Comparisons are null-safe and strings must match exactly.
MEMBER_COLUMNS = {"name": STRING, "vipid": BIGINT, "brandid": INT, "copid": INT}
MEMBER = tuple(MEMBER_COLUMNS)
SUBJECT_MEMBER = ("classification", *MEMBER)

ACTIVITY = schema_of(**MEMBER_COLUMNS, acttype=INT, count=BIGINT)
DELIVERED_ACTIVITY = schema_of(ACTIVITY, act_time=TIME)
TIMED_ACTIVITY = schema_of(DELIVERED_ACTIVITY, load_time=TIME)
WEIGHTS = schema_of(subject=INT, type=INT, weight=DOUBLE)
WEIGHT_SETTINGS = schema_of(schema_of(id=BIGINT), WEIGHTS)
CARDS = schema_of(vipid=BIGINT)
FILE_LINES = schema_of(line_id=BIGINT, file_name=STRING, line=STRING)

MEMBER_FREQ = schema_of(classification=INT, **MEMBER_COLUMNS, freq=DOUBLE)
MEMBER_TIERS = schema_of(
    **MEMBER_COLUMNS, freq=DOUBLE, fraction=BIGINT, clu_category=INT, classification=INT
)
TIERS_WITH_CUTS = schema_of(MEMBER_TIERS, low_cut=DOUBLE, high_cut=DOUBLE)
TIER_HISTORY = schema_of(schema_of(run_no=INT), MEMBER_TIERS)
RANGES = schema_of(
    acttype=INT, brandid=INT, shardingid=INT, rang=STRING, maximum=BIGINT
)
RANGE_LOG = schema_of(schema_of(id=BIGINT), RANGES)

# Maps each target type to the other source types that may be cast to it.
_COMPATIBLE_TYPES = {
    INT: (ByteType, ShortType),
    BIGINT: (ByteType, ShortType, IntegerType),
    DOUBLE: (ByteType, ShortType, IntegerType, FloatType, DecimalType),
    TIME: (TimestampType,),
}


class SchemaError(ValueError):
    """Raised when a required input column is missing, is ambiguous or has an incompatible type."""


def conform_to_schema(
    df: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Select, rename and cast columns to match ``schema``, or raise ``SchemaError``.

    Column names are matched case-insensitively, narrower numeric types are widened, and extra columns
    are dropped unless listed in ``keep``. All errors are reported together, before any data is read.
    """
    errors, select_exprs = [], []
    source_fields = df.schema.fields
    for target in schema:
        target_type = target.dataType.simpleString()
        matches = [
            field for field in source_fields if field.name.lower() == target.name
        ]
        if len(matches) != 1:
            errors.append(
                f"column {target.name} is {'ambiguous' if matches else 'missing'}"
            )
        elif not _is_compatible_type(matches[0].dataType, target.dataType):
            errors.append(
                f"column {target.name} is {matches[0].dataType.simpleString()}, not {target_type}"
            )
        else:
            select_exprs.append(
                f"CAST(`{matches[0].name}` AS {target_type}) AS `{target.name}`"
            )
    if errors:
        raise SchemaError("; ".join(errors))
    return df.selectExpr(
        *select_exprs, *(f"`{name}`" for name in keep if name not in schema.names)
    )


def _is_compatible_type(source_type: DataType, target_type: DataType) -> bool:
    return source_type == target_type or isinstance(
        source_type, _COMPATIBLE_TYPES.get(target_type, ())
    )
