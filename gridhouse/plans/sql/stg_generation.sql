FROM staged_generation
