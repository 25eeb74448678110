FROM staged_load WHERE ts IS NULL OR ts >= '2024-03-20'
