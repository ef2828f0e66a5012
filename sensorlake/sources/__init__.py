"""Reading and writing files: landing folder, audit, raw scans, store, report."""
