"""Report documents made up of named sections: numbers, ordered lists or maps.

A document is a DataFrame of ``(section, key, position, value)`` entries. Its JSON form has one line
per entry, so it can be ranked, serialized and parsed in parallel without loading it into a single task.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.ranking import with_position
from tillwise.sources.scratch import materialize

_BRACKETS = {"number": ("", ""), "list": (" [", "]"), "map": (" {", "}")}


@dataclass(frozen=True)
class SectionFormat:
    """Output format of a document section. Lists and maps are sorted by ``order``, then by key."""

    shape: Literal["number", "list", "map"]
    value_type: Literal["double", "bigint"]
    order: Literal["largest_first", "key", "numeric_key"] = "largest_first"
    limit: int | None = None


Layout = Mapping[str, SectionFormat]


def to_document(entries: DataFrame, layout: Layout) -> DataFrame:
    """Rank ``(section, key, value)`` entries per section. Number sections have an empty key and default to 0."""
    section = F.col("section")
    sort_key = F.when(_section_matches(layout, order="largest_first"), -F.col("value"))
    order_by = [
        sort_key.when(
            _section_matches(layout, order="numeric_key"),
            F.col("key").try_cast("double"),
        ),
        "key",
    ]
    entries = materialize(entries.select("section", "key", "value"))
    collection_entries = entries.filter(
        _section_matches(layout, limit=None) & ~_section_matches(layout, shape="number")
    )
    for name, fmt in layout.items():
        if fmt.limit is not None:
            collection_entries = collection_entries.union(
                entries.filter(section == name).orderBy(*order_by).limit(fmt.limit)
            )

    number_names = F.lit(
        [name for name, fmt in layout.items() if fmt.shape == "number"]
    ).cast("array<string>")
    number_sections = entries.sparkSession.range(1, numPartitions=1).select(
        F.explode(number_names).alias("section")
    )
    number_entries = (
        entries.filter(_section_matches(layout, shape="number"))
        .unionByName(number_sections, allowMissingColumns=True)
        .groupBy(section)
        .agg(
            F.lit("").alias("key"),
            F.lit(1).alias("position"),
            F.coalesce(F.max("value"), F.lit(0.0)).alias("value"),
        )
    )
    return number_entries.unionByName(
        with_position(collection_entries, order_by, group_by=["section"])
    )


def to_json_lines(document: DataFrame, layout: Layout) -> DataFrame:
    """Serialize a document to ordered lines of JSON text. Entries are indented; section headers are not."""
    headers, prefix = [], "{"
    for name, fmt in layout.items():
        opening, closing = _BRACKETS[fmt.shape]
        headers.append(f'{prefix}"{name}":{opening}')
        prefix = f"{closing}, "
    headers.append(prefix.removesuffix(", ") + "}")
    header_lines = document.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(F.lit(headers)), F.lit(0)
    )

    key = _to_json_value("key")
    int_value = _to_json_value(F.col("value").try_cast("bigint"))
    value = F.when(_section_matches(layout, value_type="bigint"), int_value).otherwise(
        _to_json_value("value")
    )
    entry = (
        F.when(
            _section_matches(layout, shape="list"),
            F.format_string('{"key": %s, "value": %s}', key, value),
        )
        .when(
            _section_matches(layout, shape="map"), F.format_string("%s: %s", key, value)
        )
        .otherwise(value)
    )
    section_no = F.array_position(F.lit(list(layout)), F.col("section")) - 1
    line = F.concat(F.when(F.col("position") == 1, "    ").otherwise("  , "), entry)
    lines = document.select(
        section_no.alias("section_no"), line.alias("line"), "position"
    ).union(header_lines)
    return lines.orderBy("section_no", "position").select("line")


def from_json_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Parse the output of ``to_json_lines`` back into a document. Requires a ``line_no`` column."""
    is_entry = F.col("line").startswith(" ")
    header_line_nos = F.lit(
        sorted(row.line_no for row in lines.filter(~is_entry).take(len(layout) + 1))
    )
    section_no = F.size(
        F.filter(
            header_line_nos, lambda header_line_no: header_line_no < F.col("line_no")
        )
    )
    entry = F.regexp_replace("line", r"\A[ ,]+", "")
    key_value = (
        F.when(
            _section_matches(layout, shape="list"),
            _parse_json_entry("%s", entry, "key string, value double"),
        )
        .when(
            _section_matches(layout, shape="map"),
            F.map_entries(_parse_json_entry("{%s}", entry, "map<string, double>"))[0],
        )
        .otherwise(
            _parse_json_entry(
                '{"key": "", "value": %s}', entry, "key string, value double"
            )
        )
    )
    location_columns = {
        "section": F.element_at(F.lit(list(layout)), section_no),
        "position": (F.col("line_no") - F.element_at(header_line_nos, section_no)).cast(
            "int"
        ),
    }
    entries = (
        lines.filter(is_entry)
        .withColumns(location_columns)
        .withColumn("pair", key_value)
    )
    return entries.select("section", "pair.key", "position", "pair.value")


def _section_matches(layout: Layout, **settings: object) -> Column:
    """Return a predicate for entries whose section format matches all the given settings."""
    return F.col("section").isin(
        [name for name, fmt in layout.items() if settings.items() <= vars(fmt).items()]
    )


def _to_json_value(value: Column | str) -> Column:
    return F.regexp_replace(F.to_json(F.array(value)), r"\A\[|\]\z", "")


def _parse_json_entry(template: str, entry: Column, schema: str) -> Column:
    return F.from_json(F.format_string(template, entry), schema, {"mode": "FAILFAST"})
