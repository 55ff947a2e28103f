"""Jobs: each reads its tables from a folder of Parquet tables (one
``<name>.parquet`` per table), chains operators and returns a DataFrame;
jobs that publish also write their outputs under a folder they are given or
under the session's shared checkpoint folder."""
