"""Reading stored tables and rates; reading and writing backups and exports."""

from spendlens.sources.rates import RateBook, load_fx_rates
from spendlens.sources.tables import Ledger, create_tables, read_table, table_path

__all__ = ["Ledger", "RateBook", "create_tables", "load_fx_rates", "read_table", "table_path"]
