"""Reading and writing the stored tables, and turning landed inputs (market
data responses, purchase forms, edit requests) into typed rows."""
