"""End-to-end jobs over a folder of tables: each reads its inputs with the
declared schemas, runs the operators and writes every changed table to a new
location under the shared storage root."""
