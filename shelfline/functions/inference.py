"""The types of a file's fields, inferred row by row, so that no file affects another."""

from __future__ import annotations

from collections import defaultdict
from functools import lru_cache
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfline.datatypes import to_ddl, outline, infer_type_from_signatures

MEMBERS_AT_ONCE, FILES_AT_ONCE = 4096, 256
# A marked string with a character that no number has.
NON_NUMERIC_STRING_PATTERN = r"\A [0-9+\-.,eE]*+[^0-9+\-.,eE]"


def infer_member_types(members: Column, ignore_case: bool = False) -> Column:
    """A map from each key among one file's `json.marked_members` to the type of all its values.

    With `ignore_case`, keys that differ only in case are one field, under its least spelling. Null
    gives null. Types nest to any depth, which no expression can follow, so a Python worker folds
    each file's distinct values.
    """

    def entry(member: Column) -> Column:
        name = F.lower(member.key) if ignore_case else member.key
        # All such texts have one type, so one of them stands for the others.
        value = F.when(
            member.value.rlike(NON_NUMERIC_STRING_PATTERN), " text"
        ).otherwise(member.value)
        return F.struct(
            name.alias("name"), member.key.alias("key"), value.alias("value")
        )

    distinct = F.array_distinct(F.transform(members, entry))
    return F.arrow_udf(infer_types, "map<string,string>")(distinct)


def infer_types(files: pa.Array) -> pa.Array:
    """The types of each file's members. Only a few of those are Python objects at any time."""
    outline_of = lru_cache(MEMBERS_AT_ONCE)(outline)
    type_name = lru_cache(MEMBERS_AT_ONCE)(
        lambda outlines: to_ddl(infer_type_from_signatures(outlines))
    )
    members = files.flatten()
    pieces = (
        members.slice(at, MEMBERS_AT_ONCE)
        for at in range(0, len(members), MEMBERS_AT_ONCE)
    )
    entries = (
        entry
        for few in pieces
        for entry in zip(*(p.to_pylist() for p in few.flatten()))
    )

    def of_file(size: int) -> list[tuple[str, str]]:
        keys = defaultdict(set)
        outlines = defaultdict(set)
        for _, (name, key, value) in zip(range(size), entries):
            keys[name].add(key)
            outlines[name].add(outline_of(value))
        return [(min(keys[n]), type_name(frozenset(outlines[n]))) for n in sorted(keys)]

    maps = pa.map_(pa.string(), pa.string())
    types = (
        pa.array([None if size is None else of_file(size) for size in sizes], maps)
        for sizes in batched(files.value_lengths().to_pylist(), FILES_AT_ONCE)
    )
    return pa.concat_arrays([pa.array([], maps), *types])
