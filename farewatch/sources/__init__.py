"""Feed storage, JSON decoding and message-bus source options."""
