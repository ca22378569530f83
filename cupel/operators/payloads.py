"""Parse raw JSON messages into typed records, and serialize records back to messages."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from cupel.functions import json_fields
from cupel.functions.values import (
    any_of,
    finite,
    first_matching_label,
    is_finite,
    evaluate_once,
)
from cupel.schemas import INGESTED_AT, FieldType, Topic

FIELD_READERS = {
    FieldType.TEXT: json_fields.as_text,
    FieldType.NUMBER: json_fields.as_number,
    FieldType.INTEGER: json_fields.as_integer,
    FieldType.EPOCH: json_fields.as_truncated,
}


def _validate_flat_object(parsed: Column, fields: Mapping[str, FieldType]) -> Column:
    """Return the `parse_flat_object` result, or null if it is corrupt or possibly lossy.

    Epochs are parsed as doubles, which are exact only up to 2^53.
    """
    lossy_checks = [
        F.abs(parsed[name]) >= 2.0**53
        for name, field_type in fields.items()
        if field_type is FieldType.EPOCH
    ]
    text_fields = [
        parsed[name]
        for name, field_type in fields.items()
        if field_type is FieldType.TEXT
    ]
    lossy_checks += map(json_fields.may_be_respelled, text_fields)
    return when(
        any_of([parsed[json_fields.CORRUPT_RECORD_COLUMN].isNotNull(), *lossy_checks]),
        None,
    ).otherwise(parsed)


def with_parsed_payload(
    df: DataFrame, payload: Column, fields: Mapping[str, FieldType]
) -> DataFrame:
    """Parse `payload` into the columns used by `payload_field`, `is_object` and `build_format_checks`.

    Only payloads that fail flat-object validation are parsed again, as tokens.
    """
    schema = ", ".join(
        f"`{name}` {'double' if field_type is FieldType.EPOCH else field_type.sql_type}"
        for name, field_type in fields.items()
    )
    tokens = when(isnull("_plain"), json_fields.extract_field_tokens(payload, fields))
    return (
        df.withColumn("_plain", json_fields.parse_flat_object(payload, schema))
        .withColumn("_plain", _validate_flat_object(col("_plain"), fields))
        .withColumn("_tokens", evaluate_once(tokens))
    )


def _get_field_token(name: str) -> Column:
    return json_fields.get_token(col("_tokens"), name)


def is_object() -> Column:
    return isnotnull("_plain") | isnotnull("_tokens")


def payload_field(name: str, field_type: FieldType) -> Column:
    parsed_value = col("_plain")[name].cast(field_type.sql_type)
    return when(isnull("_tokens"), parsed_value).otherwise(
        FIELD_READERS[field_type](_get_field_token(name))
    )


def with_parsed_ids(
    messages: DataFrame, payload: Column, topics: Sequence[Topic]
) -> DataFrame:
    """Parse only the id fields of the given topics, for use by `message_id` and `is_object`."""
    return with_parsed_payload(
        messages, payload, {topic.key: FieldType.TEXT for topic in topics}
    )


def message_id(topics: Sequence[Topic]) -> Column:
    """Return each message's id, read from the key field of its topic."""
    ids = [
        when(col("topic") == topic.name, payload_field(topic.key, FieldType.TEXT))
        for topic in topics
    ]
    return coalesce(*ids)


def _parse_topic_payloads(messages: DataFrame, topic: Topic) -> DataFrame:
    return with_parsed_payload(
        messages.filter(col("topic") == topic.name), col("value"), topic.fields
    )


def _record_columns(topic: Topic) -> list[Column]:
    fields = [
        payload_field(name, field_type).alias(name)
        for name, field_type in topic.fields.items()
    ]
    return [*fields, col("timestamp").alias(INGESTED_AT)]


def parse_all(messages: DataFrame, topic: Topic) -> DataFrame:
    """Parse each message of the topic into a typed record. Invalid messages get a null id.

    Numeric fields of the wrong type become null, undeclared fields are ignored, and `ingested_at`
    is the message timestamp.
    """
    return _parse_topic_payloads(messages, topic).select(*_record_columns(topic))


def parse(messages: DataFrame, topic: Topic) -> DataFrame:
    """Return typed records for the topic's messages that are JSON objects with an id."""
    return parse_all(messages, topic).filter(col(topic.key).isNotNull())


def build_format_checks(topic: Topic, *fields: str) -> dict[str, Column]:
    """Map rejection reasons to format checks on the given numeric fields (all by default)."""
    field_types = {name: topic.fields[name] for name in fields or topic.fields}
    numeric_tokens = [
        _get_field_token(name)
        for name, field_type in field_types.items()
        if field_type is not FieldType.TEXT
    ]
    return {
        "type_mismatch": any_of(
            [
                token.isNotNull() & json_fields.as_number(token).isNull()
                for token in numeric_tokens
            ]
        ),
        "non_finite": any_of(
            [
                ~is_finite(name)
                for name, field_type in field_types.items()
                if field_type is FieldType.NUMBER
            ]
        ),
    }


def triage(
    messages: DataFrame, topic: Topic, checks: Mapping[str, Column]
) -> DataFrame:
    """Parse as in `parse_all`, adding a `rejected` struct (raw message and reason; null if accepted).

    A message without a payload, a JSON object or an id is always rejected. `checks` maps additional
    rejection reasons to conditions on the typed record. The first matching reason is reported.
    """
    reason = first_matching_label(
        {
            "empty_payload": json_fields.is_blank(col("_message.value")),
            "unparseable": ~is_object(),
            "missing_key": col(topic.key).isNull(),
            **checks,
        }
    )
    message = struct("key", "value", "timestamp").alias("_message")
    parsed_df = _parse_topic_payloads(messages, topic).select(
        *_record_columns(topic), "_plain", "_tokens", message
    )
    rejected = struct("_message.*", col("_reason").alias("reason"))
    return parsed_df.withColumn("_reason", reason).select(
        *topic.fields,
        INGESTED_AT,
        when(isnotnull("_reason"), rejected).alias("rejected"),
    )


def get_accepted_records(triaged_df: DataFrame) -> DataFrame:
    return triaged_df.filter(col("rejected").isNull()).drop("rejected")


def rejected_messages(triaged_df: DataFrame) -> DataFrame:
    return triaged_df.filter(col("rejected").isNotNull()).select("rejected.*")


def to_messages(records: DataFrame, topic: Topic) -> DataFrame:
    """Serialize records to messages keyed by id. NaN and infinity become null, as JSON lacks them."""
    payload = [
        finite(name).alias(name) if field_type is FieldType.NUMBER else col(name)
        for name, field_type in topic.fields.items()
    ]
    return records.select(
        lit(topic.name).alias("topic"),
        col(topic.key).alias("key"),
        to_json(struct(*payload), {"ignoreNullFields": "false"}).alias("value"),
        col(INGESTED_AT).alias("timestamp"),
    )
