"""Mappings between document type ids and the codes used in order documents."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, when

from fornada.model import DOCUMENT_TYPES


def document_type_id(code: Column) -> Column:
    """Return the type id for a code such as 'fatura', or null if unknown."""
    return coalesce(
        *(when(code == known, type_id) for type_id, _, known in DOCUMENT_TYPES)
    )


def document_type_code(type_id: Column) -> Column:
    """Return the code for a type id, or null if unknown."""
    return coalesce(
        *(when(type_id == known, code) for known, _, code in DOCUMENT_TYPES)
    )
