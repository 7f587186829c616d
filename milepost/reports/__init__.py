"""Report functions that aggregate accident records into small summary tables.

Reports do not clean their input. Pass cleaned records to reproduce the published figures, or raw
records to inspect the source data. Count-only reports also accept ``AggregatedCounts``.
"""
