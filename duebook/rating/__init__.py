"""Customer ratings based on payment behaviour, and related reports."""
