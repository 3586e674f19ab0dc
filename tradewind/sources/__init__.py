"""Sources and sinks: typed readers of the extract and the CSV exports."""

from tradewind.sources.tables import (
    Tables,
    read_csv_table,
    read_customer_master,
    read_customer_points,
    read_customers,
    read_invoice_lines,
    read_table,
    read_visit_plans,
)

__all__ = [
    "Tables",
    "read_csv_table",
    "read_customer_master",
    "read_customer_points",
    "read_customers",
    "read_invoice_lines",
    "read_table",
    "read_visit_plans",
]
