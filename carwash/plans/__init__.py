"""Jobs over a registry folder: each is a function ``(spark, data_dir)``
returning a DataFrame, grouped by concern (cleaning preset, repairs,
statistics, profiling, validation, reporting, loading)."""
