SELECT topic, key, value, timestamp FROM ${decoded_messages}
