"""Readers for the log, the stage dictionary, reload requests and stored subject tables."""

from adfunnel.sources.tables import (
    read_customer_store,
    read_funnel_stage,
    read_load_request,
    read_release_log,
    read_table,
    table_path,
)

__all__ = [
    "read_customer_store",
    "read_funnel_stage",
    "read_load_request",
    "read_release_log",
    "read_table",
    "table_path",
]
