SELECT * FROM {{resample_5min}}
