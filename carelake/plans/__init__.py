"""Layer builders (raw, cleaned, star schema), reports, data-quality checks,
privacy releases, incremental maintenance and the runnable jobs."""
