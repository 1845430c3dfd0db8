"""Reports on the messages sent to the holders of suspended cards."""
