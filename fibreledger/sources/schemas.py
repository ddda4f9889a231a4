"""Schema definitions for the six feeds, and schema validation helpers."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_LONG = LongType()
_DATE = DateType()
_FLAG = BooleanType()
_TIME = TimestampType()


class SchemaError(ValueError):
    """Raised when a table does not have the columns or types that a job requires."""


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


FEED_SCHEMAS = {
    "customer_base": _struct(
        fecha_datos=_LONG,
        brand_ds=_TEXT,
        customer_id=_TEXT,
        service_id=_TEXT,
        phone_nm=_TEXT,
        daily=_FLAG,
        billing_type=_TEXT,
        service_type=_TEXT,
        plan_id=_LONG,
        monthly_fee=DecimalType(9, 2),
        activation_dt=_DATE,
        remarks=_TEXT,
        loaded_at=_TIME,
    ),
    "service_kpis": _struct(
        brand_ds=_TEXT,
        customer_id=_TEXT,
        phone_nm=_TEXT,
        service_id=_TEXT,
        account_id=_TEXT,
        service_type=_TEXT,
        kpi=_TEXT,
        period=_DATE,
        fix_access=_struct(
            workorderid=_TEXT,
            provisioning_code=_TEXT,
            remote_id=_TEXT,
            territoryowner=_TEXT,
            gescal17=_TEXT,
            gescal37=_TEXT,
            footprint_owner=_TEXT,
            footprint_rank=_LONG,
            iua=_TEXT,
        ),
        loaded_at=_TIME,
    ),
    "routers_gmm": _struct(
        data_day_dt=_DATE,
        brand_ds=_TEXT,
        customer_id=_TEXT,
        identity_ds=_TEXT,
        router_model_id=_TEXT,
        router_model_alias=_TEXT,
        router_model_wifi_type=_TEXT,
        provcode_id=_TEXT,
        workorder_id=_TEXT,
        remote_id=_TEXT,
        active_router_lg=_FLAG,
        loaded_at=_TIME,
    ),
    "routers_krtv": _struct(
        data_day_dt=_DATE,
        brand_ds=_TEXT,
        customer_id=_TEXT,
        service_id=_TEXT,
        iua=_TEXT,
        conexion_data=_struct(model=_TEXT),
        provcode_id=_TEXT,
        remoteid=_TEXT,
        loaded_at=_TIME,
    ),
    "tv_gmm": _struct(
        data_day_dt=_DATE,
        customer_id=_TEXT,
        brand_ds=_TEXT,
        device_data=_struct(modelname=_TEXT),
        loaded_at=_TIME,
    ),
    "tv_krtv": _struct(
        data_day_dt=_DATE,
        customer_id=_TEXT,
        brand_ds=_TEXT,
        deco_model=_TEXT,
        loaded_at=_TIME,
    ),
}

# Loads only pass these columns through, so a feed may omit them or use a different type.
OPTIONAL_COLUMNS = {"plan_id", "monthly_fee", "activation_dt", "remarks", "loaded_at"}

# Source systems deliver these columns as either strings or integers.
TEXT_OR_INTEGER_COLUMNS = {
    "fecha_datos",
    "customer_id",
    "service_id",
    "account_id",
    "phone_nm",
    "footprint_rank",
}


def iter_leaf_types(schema: StructType) -> Iterator[tuple[tuple[str, ...], DataType]]:
    """Yield the path and data type of every leaf field, recursively flattening structs."""
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from (
                ((field.name, *path), data_type)
                for path, data_type in iter_leaf_types(field.dataType)
            )
        else:
            yield (field.name,), field.dataType


def check_feed_schema(feed: str, schema: StructType) -> None:
    """Raise ``SchemaError`` listing every missing or mistyped required column. Case and extra columns are ignored."""
    actual_types = {
        ".".join(path).lower(): data_type for path, data_type in iter_leaf_types(schema)
    }
    errors = []
    for path, expected_type in iter_leaf_types(FEED_SCHEMAS[feed]):
        name = ".".join(path)
        if name in OPTIONAL_COLUMNS:
            continue
        allowed_types = (
            (StringType, IntegralType)
            if path[-1] in TEXT_OR_INTEGER_COLUMNS
            else type(expected_type)
        )
        if name not in actual_types:
            errors.append(f"{name} is missing")
        elif not isinstance(actual_types[name], allowed_types):
            errors.append(
                f"{name} is {actual_types[name].simpleString()}, not {expected_type.simpleString()}"
            )
    if errors:
        raise SchemaError(f"{feed}: {'; '.join(errors)}")


def require_same_schema(
    table_name: str, existing_schema: StructType, incoming_schema: StructType
) -> None:
    """Raise ``SchemaError`` unless both schemas have the same column names and types in the same order."""
    existing_columns, incoming_columns = (
        [field.simpleString().lower() for field in schema]
        for schema in (existing_schema, incoming_schema)
    )
    if existing_columns != incoming_columns:
        changes = [
            f"+{column}"
            for column in incoming_columns
            if column not in existing_columns
        ]
        changes += [
            f"-{column}"
            for column in existing_columns
            if column not in incoming_columns
        ]
        raise SchemaError(
            f"the rows do not fit {table_name} ({', '.join(changes) or 'column order'}); rebuild it first"
        )
