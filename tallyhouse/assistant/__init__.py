"""Data layer for the chat assistant: warehouse tools, knowledge base and memory."""
