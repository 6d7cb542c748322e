"""Test data builders and slow, simple reference implementations that share no code with the library."""
