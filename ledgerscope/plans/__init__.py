"""The analyses: functions from ledger DataFrames to result DataFrames."""
