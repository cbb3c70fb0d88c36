SELECT line AS json_value FROM messages WHERE line IS NOT NULL
