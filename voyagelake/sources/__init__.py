"""Landing-area readers, the Bronze loads and the lake catalog."""
