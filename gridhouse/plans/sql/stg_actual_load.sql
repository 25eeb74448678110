FROM staged_load
