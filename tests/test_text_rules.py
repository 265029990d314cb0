from rule_values import one_col

from riskmesh.functions import text


def test_silver_keeps_trailing_space_and_separators(spark):
    out = one_col(spark, ["Furto (art. 155)", "  são  paulo ", None, "05/03/2024 10:00", "Ação\tRua"],
                  text.clean_silver)
    assert out == ["FURTO ART. 155 ", "SAO PAULO", "DESCONHECIDO", "05/03/2024 10:00", "ACAO RUA"]


def test_silver_second_pass_only_trims(spark):
    # The trim runs before punctuation becomes a space, so a second pass can only
    # remove the one trailing space the first pass left; nothing else changes.
    vals = ["Furto (art. 155)", "Rua d'Oeste, 12", "ñandu º", "  x  y  ", "A-B/C:D.E_F"]
    once = one_col(spark, vals, text.clean_silver)
    twice = one_col(spark, once, text.clean_silver)
    assert twice == [o.strip(" ") for o in once]
    assert one_col(spark, twice, text.clean_silver) == twice


def test_gold_blanks_separators(spark):
    assert one_col(spark, ["05/03/2024 10:00", "Furto (art. 155)"], text.clean_gold) == [
        "05 03 2024 10 00", "FURTO ART 155 "]


def test_place_rule(spark):
    out = one_col(spark, ["S.Paulo", "0", "Santa Bárbara d'Oeste", None, "nao informado", "S Bernardo", "  "],
                  text.normalize_place)
    assert out == ["SAO PAULO", "DESCONHECIDO", "SANTA BARBARA D OESTE", "DESCONHECIDO", "DESCONHECIDO",
                   "SAO BERNARDO DO CAMPO", "DESCONHECIDO"]


def test_place_of_clean_text_is_its_place(spark):
    # Made-up spellings: separators, sentinels, aliases and white space of all kinds.
    values = ["S.Paulo", "s - andré", "S_Paulo", "NULL", ".", "-:-", "0", None, "nan", "Nao informado", "S Caetano/S Paulo", "XS PAULO",
              "\x1cVila\x1fNova\u00a0", "\u2003Rua\u3000 Um ", "\ufb01m d\u0131a", "Ação (1)", ""]
    place = lambda rule: lambda c: rule(text.clean_silver(c))
    assert one_col(spark, values, place(text.place_of_clean)) == one_col(spark, values, place(text.normalize_place))


def test_street_rule(spark):
    out = one_col(spark, ["Av. Sto. Amaro", "Via Pública", "R", "Tv Jd das Flores", "Rua Vedação 1"],
                  text.normalize_street)
    assert out == ["SANTO AMARO", "DESCONHECIDO", "RUA", "JARDIM DAS FLORES", "DESCONHECIDO"]


def test_street_prefix(spark):
    assert one_col(spark, ["SANTO AMARO DA SERRA", "AB"], text.street_prefix) == ["SANTOAMARO", "AB"]


def test_label_rule(spark):
    out = one_col(spark, ["Santa Bárbara d'Oeste", "None", " x  y ", None, "."], text.normalize_label)
    assert out == ["SANTA BARBARA DOESTE", "DESCONHECIDO", "X  Y", "DESCONHECIDO", "DESCONHECIDO"]


def test_sector_code(spark):
    out = one_col(spark, ["355030801000001.0", "355030801000001P", "35503080100000", None],
                  text.clean_sector_code)
    assert out == ["355030801000001", "355030801000001", "35503080100000", None]


def test_decimal_parsing(spark):
    out = one_col(spark, ["1,72", "X", "", "2233.0", None, "1.5d", "-3"], text.parse_decimal)
    assert out == [1.72, None, None, 2233.0, None, None, -3.0]
