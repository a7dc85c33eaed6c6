"""Writers of per-table reports, master reports and exports."""
