"""DataFrame operators of the order pipeline and the assistant log."""
