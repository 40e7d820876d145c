"""Column functions: the MessagePack codec and expressions over decoded messages."""
