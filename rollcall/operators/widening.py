"""The person schema, widened to what the data really holds, and reading persons under it.

Widening only adds, and drops no value. Every declared field keeps its name and type, so existing readers go on working.

- A declared field that cannot hold all its values gets a sibling for the others: a quoted postcode lands in
  `postcode_text`, next to the integer `postcode`.
- A common new key becomes a field, which is text if the key comes with several JSON types.
- Rare keys stay where they were sent: in the map `other_fields` of a declared object, as JSON text, while a new object
  that has any is kept whole as a variant.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    explode_outer,
    lit,
    map_filter,
    posexplode,
    regexp_count,
    regexp_replace,
    size,
    struct,
    to_json,
    transform_values,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from rollcall.functions import envelopes
from rollcall.model import LEAF_PATHS, person_type
from rollcall.operators.json_paths import count_values
from rollcall.runtime import collect_control

# A path of d steps is common if it holds d * d times this share of all values. Keys that are really data, such as ids,
# thus cannot make the schema grow without bound, in width or in depth.
COMMON_PATH_FRACTION = 1e-4
OTHER_FIELDS = "other_fields"

# The kinds of JSON value at each path of a person. Each step is "/" and the key in hex, or "/*" into an array.
Widening = dict[str, list[str]]

_RARE_KEYS = "rare keys"
_OVERFLOW = "_text"
# The declared types that lose all but one kind of JSON value.
_EXPECTED_KIND_BY_TYPE = {StructType: "object", IntegerType: "int"}
# The narrowest type for a new field, by the kinds of JSON value that it can hold.
_SCALAR_TYPES = (
    ({"boolean"}, BooleanType()),
    ({"int", "long"}, LongType()),
    ({"int", "fraction"}, DoubleType()),
)


@dataclass
class _Shape:
    """The kinds of non-null value seen at one path, and the shapes below it. None stands for an array's elements."""

    kinds: set[str] = field(default_factory=set)
    has_rare_keys: bool = False
    below: dict[str | None, "_Shape"] = field(
        default_factory=lambda: defaultdict(_Shape)
    )


def infer_widening(
    rows: DataFrame, text: Column, common_share: float = COMMON_PATH_FRACTION
) -> Widening:
    """Learn from every person in the envelopes `text`. Only declared and common paths leave the executors."""

    def step(path: Column, key: Column) -> Column:
        return concat(path, lit("/"), coalesce(F.hex(key), lit("*")))

    counts = count_values(
        rows.select(
            explode_outer(envelopes.parse_results(text, VariantType())).alias("value")
        ),
        step,
    )
    least = common_share * (counts.agg(F.sum("n_values")).first()[0] or 0)
    paths = counts.groupBy("path").agg(
        collect_set("kind").alias("kinds"), F.sum("n_values").alias("n_values")
    )
    depth = regexp_count("path", lit("/"))
    is_field = col("path").isin(*_declared_paths()) | (
        col("n_values") >= depth * depth * least
    )
    parents = (
        paths.where(~is_field)
        .select(regexp_replace("path", "/[^/]*$", "").alias("path"))
        .distinct()
    )
    fields = paths.where(is_field).join(
        parents.withColumn("mark", lit(_RARE_KEYS)), "path", "left"
    )
    return {
        path: sorted(filter(None, [*kinds, mark]))
        for path, kinds, _, mark in collect_control(fields)
    }


def _declared_paths() -> set[str]:
    leaves = [
        ["", *(key.encode().hex().upper() for key in path.split("."))]
        for path in LEAF_PATHS.values()
    ]
    return {
        "/".join(steps[: depth + 1]) for steps in leaves for depth in range(len(steps))
    }


def widened_persons(
    rows: DataFrame, text: Column, widening: Widening, keep: Sequence[str]
) -> DataFrame:
    """One row per person in the envelope `text`: the `keep` columns, `pos`, and the widened struct `person`."""
    shape = _build_shape(widening)
    wide = _widen_type(shape, person_type())
    named = _with_safe_names(wide, person_type())
    typed = envelopes.parse_results(text, wide).cast(ArrayType(named)).alias("typed")
    readings = arrays_zip(
        typed, envelopes.parse_results(text, VariantType()).alias("sent")
    )
    persons = rows.select(*keep, posexplode(readings).alias("pos", "readings")).select(
        *keep, "pos", "readings.*"
    )
    return persons.select(
        *keep,
        "pos",
        struct(*_build_field_columns(shape, person_type(), named, ())).alias("person"),
    )


def _build_shape(widening: Widening) -> _Shape:
    person = _Shape()
    for path, kinds in widening.items():
        steps = path.split("/")
        # Below a rare key nothing is a field, even if a long array has made it common.
        if all("/".join(steps[:depth]) in widening for depth in range(1, len(steps))):
            shape = person
            for step in steps[1:]:
                shape = shape.below[
                    (
                        None
                        if step == "*"
                        else bytes.fromhex(step).decode(errors="replace")
                    )
                ]
            shape.kinds, shape.has_rare_keys = (
                set(kinds) - {"null", _RARE_KEYS},
                _RARE_KEYS in kinds,
            )
    return person


def _widen_type(shape: _Shape, declared: DataType) -> DataType:
    """The declared type with the new keys added to each of its structs."""
    if not isinstance(declared, StructType):
        return declared
    new_keys = sorted(shape.below.keys() - {None, *declared.names})
    members = {
        member.name: _widen_type(shape.below[member.name], member.dataType)
        for member in declared
    }
    members.update({key: _infer_type(shape.below[key]) for key in new_keys})
    return StructType(
        [StructField(key, data_type) for key, data_type in members.items()]
    )


def _infer_type(shape: _Shape) -> DataType:
    """The type of an undeclared field. Text takes any JSON value, so it is what remains when nothing else fits."""
    if shape.has_rare_keys:
        return VariantType()
    if shape.below and shape.kinds == {"object"}:
        return _widen_type(shape, StructType())
    if shape.below and shape.kinds == {"array"}:
        return ArrayType(_infer_type(shape.below[None]))
    fitting = (
        data_type
        for kinds, data_type in _SCALAR_TYPES
        if shape.kinds and shape.kinds <= kinds
    )
    return next(fitting, StringType())


def _build_field_columns(
    shape: _Shape, declared: StructType, wide: StructType, parents: tuple
) -> Iterator[Column]:
    """Each field of a declared struct, from a person read both as `typed` and as the variant `sent`."""
    for name in wide.names:
        keys = (*parents, name)
        typed = col(".".join(["typed", *keys]))
        declared_type = declared[name].dataType if name in declared.names else None
        if isinstance(declared_type, StructType):
            members = _build_field_columns(
                shape.below[name], declared_type, wide[name].dataType, keys
            )
            yield when(typed.isNotNull(), struct(*members)).alias(name)
        else:
            yield typed.alias(name)
        held = _EXPECTED_KIND_BY_TYPE.get(type(declared_type))
        if held and shape.below[name].kinds - {held}:
            yield when(typed.isNull(), _get_variant_field(keys, "string")).alias(
                name + _OVERFLOW
            )
    if shape.has_rare_keys:
        common = sorted(shape.below.keys() - {None})
        rare = map_filter(
            _get_variant_field(parents, "map<string, variant>"),
            lambda key, _: ~key.isin(common),
        )
        yield when(
            size(rare) > 0, transform_values(rare, lambda _, value: to_json(value))
        ).alias(OTHER_FIELDS)


def _get_variant_field(keys: Sequence[str], data_type: str) -> Column:
    return try_variant_get("sent", ".".join(["$", *keys]), data_type)


def _with_safe_names(data_type: DataType, declared: DataType | None = None) -> DataType:
    """The same type with new keys turned into plain column names that are distinct whatever their case."""
    if isinstance(data_type, ArrayType):
        return ArrayType(_with_safe_names(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    known = {member.name: member.dataType for member in declared or ()}
    taken = {
        "",
        "document_id",
        OTHER_FIELDS,
        *known,
        *(name + _OVERFLOW for name in known),
    }
    renamed = []
    for member in data_type:
        name = re.sub(r"\W", "_", member.name, flags=re.ASCII)
        while member.name not in known and name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        renamed.append(
            StructField(name, _with_safe_names(member.dataType, known.get(member.name)))
        )
    return StructType(renamed)


def leaf_fields(schema: StructType, prefix: str = "") -> Iterator[tuple[str, DataType]]:
    """The dotted path and the type of every field that is no struct."""
    for member in schema:
        if isinstance(member.dataType, StructType):
            yield from leaf_fields(member.dataType, f"{prefix}{member.name}.")
        else:
            yield prefix + member.name, member.dataType
