"""Schemas of the v1 and v2 input layouts and the columns of their target tables."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class Layout:
    """The required top-level JSON fields of an input layout, grouped by type."""

    ids: tuple[str, ...]
    lists: tuple[str, ...]
    texts: tuple[str, ...] = ()
    nullable: tuple[str, ...] = ()

    @property
    def never_null(self) -> tuple[str, ...]:
        return (*self.texts, *self.ids, *self.lists)

    @property
    def fields(self) -> tuple[str, ...]:
        return (*self.never_null, *self.nullable)

    @property
    def schema(self) -> str:
        """The Spark DDL schema of a line. Ids are read as strings because they may be quoted."""
        types = dict.fromkeys(self.lists, "array<map<string,string>>")
        return ", ".join(
            f"`{name}` {types.get(name, 'string')}" for name in self.fields
        )


V2_TEXT_FIELDS = (
    "category",
    "title",
    "description",
    "brand",
    "price",
    "specTableContent",
)

V1 = Layout(
    texts=("url", "nodeID"),
    ids=("cluster_id",),
    lists=("identifiers", "schema.org_properties"),
)
V2 = Layout(
    ids=("id", "cluster_id"),
    lists=("identifiers",),
    nullable=(*V2_TEXT_FIELDS, "keyValuePairs"),
)
LAYOUTS = {"v1": V1, "v2": V2}

# The schema.org properties that become columns of a v1 offer table by default, in column order.
DEFAULT_LABELS = (
    "name",
    "price",
    "offers",
    "priceCurrency",
    "image",
    "description",
    "availability",
    "url",
    "ratingValue",
    "sku",
    "reviewCount",
    "aggregateRating",
    "brand",
    "productID",
    "manufacturer",
)


def property_columns(labels: Sequence[str]) -> list[str]:
    """Map labels to column names, raising ``ValueError`` on invalid or duplicate names."""
    columns = [f"p_{label.lower()}" for label in labels]
    invalid_labels = [label for label in labels if not re.fullmatch(r"[\w-]+", label)]
    if invalid_labels:
        raise ValueError(
            f"labels may hold only letters, digits, '_' and '-': {invalid_labels}"
        )
    if len(set(columns)) < len(columns):
        raise ValueError(f"labels must differ by more than case: {list(labels)}")
    return columns


PROPERTY_COLUMNS = tuple(property_columns(DEFAULT_LABELS))
NAME_AND_PRICE = ("p_name", "p_price")

# Columns that identify a v1 offer before it is assigned a surrogate key.
NATURAL_KEY = ("url", "node_id")

CATALOG_COLUMNS = (
    "id",
    "cluster_id",
    *(name.lower() for name in V2_TEXT_FIELDS),
    "keyvaluepairs",
)
IDENTIFIER_COLUMNS = ("prod_id", "id_type", "id_val")
