"""Reading and writing: station tables, landed report files, CSV, JDBC, state stores."""
