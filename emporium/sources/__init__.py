"""Where tables come from and where they go: folders of Parquet tables,
the published warehouse, the country lookup and relational databases."""
