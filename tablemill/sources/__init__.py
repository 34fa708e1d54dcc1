"""Typed readers for the raw tables, CSV and LIBSVM files, and text-line parsers."""

from tablemill.sources.files import read_csv, read_libsvm, read_text_lines, write_libsvm
from tablemill.sources.libsvm_lines import (
    ParsedVectorLines,
    materialize_ml_examples,
    parse_vector_lines,
)
from tablemill.sources.tables import RAW_TABLES, read_table, table_path

__all__ = [
    "ParsedVectorLines",
    "RAW_TABLES",
    "materialize_ml_examples",
    "parse_vector_lines",
    "read_csv",
    "read_libsvm",
    "read_table",
    "read_text_lines",
    "table_path",
    "write_libsvm",
]
