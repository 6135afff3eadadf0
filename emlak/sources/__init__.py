"""Inputs and outputs: the parquet tables, CSV exports and saved models."""
from emlak.sources.csv_lines import parse_lines, parsed_rows, quarantine
from emlak.sources.tables import dataset_folder, read_table, work_root

__all__ = [
    "dataset_folder",
    "parse_lines",
    "parsed_rows",
    "quarantine",
    "read_table",
    "work_root",
]
