WITH {{routed}}
SELECT filename, filesize, pos, code, format FROM matches
