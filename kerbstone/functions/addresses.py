"""Street name standardisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbstone.functions.names import ColumnOrName, column
from kerbstone.functions.text import map_values

# Spanish street types and their common abbreviations.
STREET_TYPES = {
    "avenida": ("avda", "avd", "av"),
    "calle": ("cl", "c"),
    "camino": ("cmno",),
    "carretera": ("ctra",),
    "glorieta": ("gta",),
    "paseo": ("pso", "pº"),
    "plaza": ("plza", "pza", "pl"),
    "ronda": ("rda",),
    "travesía": ("trva",),
}

_FIRST_WORD_PATTERN = r"\A([^./ ]++)[./ ]++(?:de )?(?=.)"


def standardise_street(street: ColumnOrName) -> Column:
    """Expand the street type in an already cleaned street name and remove the optional "de" that follows it.

    "avda. olmos" and "avenida de olmos" both become "avenida olmos".
    """
    canonical_types = {
        variant: full_name
        for full_name, abbreviations in STREET_TYPES.items()
        for variant in (full_name, *abbreviations)
    }
    street_type = map_values(
        F.regexp_extract(column(street), _FIRST_WORD_PATTERN, 1), canonical_types
    )
    standardised = F.concat(
        street_type, F.regexp_replace(column(street), _FIRST_WORD_PATTERN, " ")
    )
    return F.coalesce(standardised, column(street))
