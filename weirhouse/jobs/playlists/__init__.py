"""Music playlists: nested JSON documents normalised into album, artist and song tables."""
