"""DataFrame-to-DataFrame operators over retail sales."""
