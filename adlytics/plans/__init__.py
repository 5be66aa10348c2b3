"""End-to-end jobs: each reads a folder of input tables and returns one
result DataFrame. Jobs that store tables (cleaned exports, the warehouse)
write under the session's shared work folder (``spark.checkpoint.dir``)
unless given an explicit output root."""
