SELECT * FROM ${repaired_records} WHERE registered > 0
