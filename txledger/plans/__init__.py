"""Jobs over the deployment's tables: each takes (spark, data_dir) and returns
the job's result as a DataFrame. `data_dir` holds tx_messages, landing_files,
daily_ledger, ledger_adjustments and applied_files as Parquet."""
