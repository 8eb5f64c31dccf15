"""The workloads: retail star schema, sales feeds to a star schema, the
organisation chain, file loads and the analytical questions.  Each public
function of ``(spark, source_dir)`` runs one job over the raw tables of
``source_dir`` and returns its result as a DataFrame."""
