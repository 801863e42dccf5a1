"""DataFrame operators: moderation, message logs, change capture, metrics, offsets and evaluation."""
