"""Star schema definition: five dimensions and a fact table."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.dates import date_parts
from kerbstone.operators.joins import attach
from kerbstone.registers import licences


@dataclass(frozen=True)
class Dimension:
    """A dimension whose members are the distinct combinations of `attributes`.

    `key` names the surrogate key column, if any. `derived` returns extra columns computed from the attributes.
    """

    name: str
    attributes: tuple[str, ...]
    key: str | None = None
    derived: Callable[[], dict[str, Column]] = dict

    @property
    def referred_to_by(self) -> str:
        """The join key to the fact table: the surrogate key if there is one, otherwise the natural key."""
        return self.key or self.attributes[0]

    def with_derived(self, members: DataFrame) -> DataFrame:
        """Add the derived columns to `members`."""
        return members.select(
            "*", *(expr.alias(name) for name, expr in self.derived().items())
        )


def _calendar_columns() -> dict[str, Column]:
    return dict(zip(("dia", "mes", "anio"), date_parts("fecha"), strict=True))


DATE = Dimension("dim_fecha", ("fecha",), "id_fecha", _calendar_columns)
LICENCE = Dimension("dim_licencia", licences.DIMENSION_ATTRIBUTES, "id_licencia")
LOCATION = Dimension(
    "dim_ubicacion",
    (
        "desc_distrito",
        "desc_barrio",
        "desc_vial_edif",
        "num_edif",
        "cod_postal",
        "coordenadas_x",
        "coordenadas_y",
    ),
    "id_ubicacion",
)
# These two have no surrogate key and their natural keys are not unique, so joining on them can duplicate facts.
TERRACE = Dimension(
    "dim_terraza",
    (
        "id_terraza",
        "desc_nombre",
        "desc_situacion_terraza",
        "desc_periodo_terraza",
        "desc_ubicacion_terraza",
    ),
)
PREMISES = Dimension("dim_local", ("id_local", "rotulo", "desc_situacion_local"))

KEYED_DIMENSIONS = (DATE, LICENCE, LOCATION)
DIMENSIONS = (*KEYED_DIMENSIONS, TERRACE, PREMISES)

FACT_TABLE = "fact_licencias_terrazas"
# Streaming fact table, where a late-arriving row can replace an existing one.
LIVE_FACT_TABLE = f"{FACT_TABLE}_live"
FOREIGN_KEYS = tuple(dimension.key for dimension in KEYED_DIMENSIONS)
NATURAL_KEYS = ("id_local", "id_terraza")
# A terrace's measures are repeated for each of its licences, so summing them over facts overcounts.
MEASURES = ("superficie_es", "superficie_to", "mesas", "sillas")
FACT_COLUMNS = (*FOREIGN_KEYS, *NATURAL_KEYS, *MEASURES)

# Source-to-warehouse column names, where they differ.
TERRACE_COLUMN_MAPPING = {
    "row_no": "terrace_row_no",
    "desc_distrito_local": "desc_distrito",
    "desc_barrio_local": "desc_barrio",
    "desc_vial_edificio": "desc_vial_edif",
    "num_edificio": "num_edif",
    "coordenada_x_local": "coordenadas_x",
    "coordenada_y_local": "coordenadas_y",
    "mesas_es": "mesas",
    "sillas_es": "sillas",
}
LICENCE_COLUMN_MAPPING = {"row_no": "licence_row_no", "fecha_dec_lic": "fecha"}

MemberSource = Callable[[Dimension], DataFrame]


def is_unresolved() -> Column:
    """Return a condition that is true when any of a fact's foreign keys is null."""
    return F.greatest(*(F.col(key).isNull() for key in FOREIGN_KEYS))


def with_attributes(facts: DataFrame, get_members: MemberSource) -> DataFrame:
    """Denormalise facts by replacing surrogate keys with their dimension attributes."""
    extra_columns = [name for name in facts.columns if name not in FACT_COLUMNS]
    for dimension in KEYED_DIMENSIONS:
        facts = attach(
            facts,
            get_members(dimension).select(dimension.key, *dimension.attributes),
            [dimension.key],
        )
    attributes = [
        name for dimension in KEYED_DIMENSIONS for name in dimension.attributes
    ]
    return facts.select(*NATURAL_KEYS, *attributes, *MEASURES, *extra_columns)
