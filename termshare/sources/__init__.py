"""Reading and writing the layer tables and their inputs."""
