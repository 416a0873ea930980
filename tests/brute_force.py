"""Brute-force Python reference implementations of jobs that can't be expressed in SQL."""

import ast
import csv
import io
import json
import math
import re
import sys
from collections import defaultdict
from contextlib import suppress
from datetime import date
from fractions import Fraction

import numpy as np
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructType,
)

from reelstream.functions.cells import MISSING_TOKENS

UNPARSEABLE = object()

csv.field_size_limit(sys.maxsize)


def split_cells(record: str) -> list[str | None]:
    cells = next(csv.reader(io.StringIO(record, newline="")))
    return [None if cell in MISSING_TOKENS else cell for cell in cells]


def parse_literal(cell: str) -> object:
    text = cell[1:-1] if len(cell) > 1 and cell[0] == cell[-1] == '"' else cell
    for parse in (
        ast.literal_eval,
        lambda source: json.loads(source.replace("'", '"')),
    ):
        with suppress(ValueError, SyntaxError, TypeError):
            return json.loads(json.dumps(parse(text), allow_nan=False))
    return UNPARSEABLE


def coerce_to_type(value: object, data_type: DataType) -> object:
    """Coerce a parsed literal to a Spark type; raise ``TypeError`` if it is incompatible."""
    match data_type, value:
        case _, None:
            return None
        case ArrayType(), list():
            return [coerce_to_type(item, data_type.elementType) for item in value]
        case StructType(), dict():
            return {
                field.name: coerce_to_type(value.get(field.name), field.dataType)
                for field in data_type
            }
        case StringType(), str():
            return value
        case LongType(), int() if type(value) is int and -(2**63) <= value < 2**63:
            return value
    raise TypeError(value)


def parse_cell(cell: str | None, data_type: DataType) -> object:
    """Parse a cell as the given type; raise ``ValueError`` for an invalid number."""
    if isinstance(data_type, BooleanType):
        return (cell or "").lower() == "true"
    if cell is None or isinstance(data_type, StringType):
        return cell
    if isinstance(data_type, NumericType):
        return _parse_number(cell, data_type)
    with suppress(ValueError, TypeError):
        if isinstance(data_type, DateType):
            return (
                date.fromisoformat(cell)
                if re.fullmatch(r"\d{4}-\d\d-\d\d", cell)
                else None
            )
        return coerce_to_type(parse_literal(cell), data_type)
    return None


def _parse_number(cell: str, data_type: NumericType) -> float | int:
    if set(cell) - set("0123456789+-.eE ") or not math.isfinite(float(cell)):
        raise ValueError(cell)
    if isinstance(data_type, DoubleType):
        return float(cell)
    number = Fraction(cell)
    limit = 2**31 if isinstance(data_type, IntegerType) else 2**63
    if number.denominator != 1 or not -limit <= number < limit:
        raise ValueError(cell)
    return int(number)


def costar_groups(casts: list[set[int]]) -> list[tuple]:
    casts_by_actor = defaultdict(list)
    for cast in casts:
        for actor in cast:
            casts_by_actor[actor].append(cast)
    rows, unvisited = [], set(casts_by_actor)
    while unvisited:
        component = [unvisited.pop()]
        for actor in component:
            for cast in casts_by_actor[actor]:
                component += unvisited & cast
                unvisited -= cast
        component_id = min(component)
        rows += [
            (actor, component_id, len(component), len(casts_by_actor[actor]))
            for actor in component
        ]
    return rows


def actor_influence(casts: list[set[int]]) -> list[tuple]:
    """Compute exact PageRank scores by solving the dense linear system."""
    actors = sorted(set().union(*casts))
    incidence = np.array(
        [[actor in cast for cast in casts if cast] for actor in actors], float
    )
    movie_counts = incidence.sum(axis=1)
    transition = (incidence / incidence.sum(axis=0)) @ (incidence.T / movie_counts)
    scores = np.linalg.solve(
        np.eye(len(actors)) - 0.85 * transition, np.full(len(actors), 0.15)
    )
    return list(zip(actors, movie_counts.astype(int).tolist(), scores.tolist()))
